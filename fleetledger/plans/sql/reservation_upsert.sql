-- Reservations not in the feed, plus every feed row.
SELECT rsrv_resn, rsrv_last_urs_rs_datm, rsrv_status, rsrv_status_extended FROM reservations
WHERE rsrv_resn NOT IN (SELECT rsrv_resn FROM reservation_feed)
UNION ALL
SELECT rsrv_resn, rsrv_last_urs_rs_datm, rsrv_status, rsrv_status_extended FROM reservation_feed
