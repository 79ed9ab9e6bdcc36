-- Rental sentinels as nulls and flags.
SELECT rntl_mvnr, CASE WHEN rsrv_resn <> 0 THEN rsrv_resn END AS rsrv_resn,
       CASE WHEN CAST(rntl_return_date AS DATE) <> DATE '1899-12-31' THEN CAST(rntl_return_date AS DATE) END AS return_date,
       coalesce(cstm_kdnr = 0, false) AS dummy_customer,
       coalesce(vhcl_int_num = 99999999, false) AS dummy_vehicle
FROM rentals
