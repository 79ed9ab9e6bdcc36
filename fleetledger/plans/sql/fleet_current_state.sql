-- Current fleet with branch, class level and state.
SELECT v.vhcl_int_num, v.vhcl_plate, v.brnc_code, b.brnc_name AS branch_name, v.vhcl_group,
       g.vhgr_category_level1 AS class_level1,
       CASE WHEN v.vhcl_on_rent_flg = 1 THEN 'ON_RENT' WHEN v.vhcl_ready_to_rent_flg = 1 THEN 'READY' ELSE 'OTHER' END AS state
FROM vehicles v
LEFT JOIN branches b ON b.brnc_code = v.brnc_code
LEFT JOIN vehicle_groups g ON g.vhgr_crs = v.vhcl_group
