-- Rentals with branch names, plate, model and reserved class.
SELECT r.rntl_mvnr, hb.brnc_name AS handover_branch, rb.brnc_name AS return_branch,
       v.vhcl_plate AS plate,
       CASE WHEN v.vhcl_int_num IS NOT NULL
            THEN trim(coalesce(v.vhmd_brand_name, '') || ' ' || coalesce(v.vhmd_generic_model, '')) END AS vehicle,
       r.vhgr_crs AS delivered_class, s.vhgr_crs AS reserved_class
FROM rentals r
LEFT JOIN branches hb ON hb.brnc_code = r.brnc_code_handover
LEFT JOIN branches rb ON rb.brnc_code = r.brnc_code_return
LEFT JOIN vehicles v ON v.vhcl_int_num = r.vhcl_int_num AND r.vhcl_int_num <> 99999999
LEFT JOIN reservations s ON s.rsrv_resn = r.rsrv_resn AND r.rsrv_resn > 0
