-- Speed and congestion around current incidents in five-minute steps.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
p AS (
  SELECT c.incident_id, t.speed, t.reference_speed, t.congestion, epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000 AS delta_sec
  FROM cur c JOIN traffic t ON t.xd_id = c.XDSegID AND t.speed > 0
  WHERE epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000 >= -3600 AND epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000 < 3600)
SELECT CAST(5 * floor(delta_sec / 300.0) AS INT) AS minutes, count(*) AS n_readings, count(DISTINCT incident_id) AS n_incidents,
       avg(speed / reference_speed) FILTER (reference_speed > 0) AS avg_speed_ratio, avg(congestion) AS avg_congestion
FROM p GROUP BY 1
