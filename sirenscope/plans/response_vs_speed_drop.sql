-- Mean response per segment by whether the nearest reading is below the reference speed.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
nr AS (
  SELECT c.XDSegID, c.response_time_sec, t.speed < t.reference_speed AS below_reference
  FROM cur c JOIN traffic t ON t.xd_id = c.XDSegID AND t.speed > 0
  WHERE abs(epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000) <= 300
  QUALIFY row_number() OVER (PARTITION BY c.incident_id ORDER BY abs(epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000),
                             t.measurement_tstamp, t.speed, t.congestion NULLS LAST, t.reference_speed NULLS LAST) = 1)
SELECT XDSegID, below_reference, count(*) AS n_incidents, count(response_time_sec) AS n_measured,
       avg(response_time_sec) AS avg_response_time_sec
FROM nr GROUP BY ALL
