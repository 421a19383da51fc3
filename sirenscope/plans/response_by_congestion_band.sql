-- Mean response by tenth of the nearest congestion.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
nr AS (
  SELECT c.incident_id, c.time_utc, c.XDSegID, c.response_time_sec, t.measurement_tstamp,
         epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000 AS delta_sec,
         t.speed, t.congestion
  FROM cur c JOIN traffic t ON t.xd_id = c.XDSegID AND t.speed > 0
  WHERE abs(epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000) <= 300
  QUALIFY row_number() OVER (PARTITION BY c.incident_id
                             ORDER BY abs(delta_sec), t.measurement_tstamp, t.speed, t.congestion NULLS LAST) = 1)
SELECT CASE WHEN congestion IS NOT NULL THEN least(floor(congestion * 10), 9) / 10 END AS band, count(*) AS n_incidents, count(response_time_sec) AS n_measured, avg(response_time_sec) AS avg_response_time_sec FROM nr GROUP BY 1
