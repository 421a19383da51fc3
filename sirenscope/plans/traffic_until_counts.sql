-- Per current incident, valid readings of its segment up to 300 s after it.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT c.incident_id, c.XDSegID, count(t.xd_id) AS n_readings, max(t.measurement_tstamp) AS last_tstamp
FROM cur c LEFT JOIN traffic t
  ON t.xd_id = c.XDSegID AND t.speed > 0
 AND epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000 <= 300
WHERE c.XDSegID IS NOT NULL
GROUP BY c.incident_id, c.XDSegID
