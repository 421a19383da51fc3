-- Each current incident with the last valid reading of its segment up to its instant.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT c.incident_id, c.time_utc, c.XDSegID, c.response_time_sec, t.measurement_tstamp,
       epoch_us(c.time_utc) // 1000000 - epoch_us(t.measurement_tstamp) // 1000000 AS age_sec, t.speed, t.congestion
FROM cur c JOIN traffic t ON t.xd_id = c.XDSegID AND t.speed > 0 AND t.measurement_tstamp <= c.time_utc
QUALIFY row_number() OVER (PARTITION BY c.incident_id ORDER BY t.measurement_tstamp DESC, t.speed, t.congestion NULLS LAST) = 1
