-- Reservations with branch names and reserved class levels.
SELECT s.rsrv_resn, hb.brnc_name AS handover_branch, rb.brnc_name AS return_branch, s.vhgr_crs,
       g.vhgr_category_level1 AS class_level1, g.vhgr_category_level2 AS class_level2,
       g.vhgr_category_level3 AS class_level3
FROM reservations s
LEFT JOIN branches hb ON hb.brnc_code = s.brnc_code_handover
LEFT JOIN branches rb ON rb.brnc_code = s.brnc_code_return
LEFT JOIN vehicle_groups g ON g.vhgr_crs = s.vhgr_crs
