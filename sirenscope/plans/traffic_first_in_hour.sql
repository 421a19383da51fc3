-- Each current incident with the earliest valid reading of its segment and UTC hour.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT c.incident_id, c.time_utc, c.XDSegID, c.response_time_sec, t.measurement_tstamp, t.speed, t.congestion
FROM cur c JOIN traffic t
  ON t.xd_id = c.XDSegID AND t.speed > 0
 AND date_trunc('hour', timezone('UTC', t.measurement_tstamp)) = date_trunc('hour', timezone('UTC', c.time_utc))
QUALIFY row_number() OVER (PARTITION BY c.incident_id
                           ORDER BY t.measurement_tstamp, t.speed, t.congestion NULLS LAST) = 1
