-- Each current incident with its road, the reports of its hour and its nearest reading.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
nr AS (
  SELECT c.incident_id, c.time_utc, c.XDSegID, c.response_time_sec, t.measurement_tstamp,
         epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000 AS delta_sec,
         t.speed, t.congestion
  FROM cur c JOIN traffic t ON t.xd_id = c.XDSegID AND t.speed > 0
  WHERE abs(epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000) <= 300
  QUALIFY row_number() OVER (PARTITION BY c.incident_id
                             ORDER BY abs(delta_sec), t.measurement_tstamp, t.speed, t.congestion NULLS LAST) = 1),
w AS (
  SELECT epoch_us(timestamp_utc) // 3600000000 AS h, count(*) AS n,
         coalesce(list_sort(list(DISTINCT description) FILTER (description IS NOT NULL)), []) AS labels
  FROM weather WHERE station_id IN ('KBNA', 'KJWN') GROUP BY 1)
SELECT c.incident_id, c.time_utc, CAST(make_timestamp(epoch_us(c.time_utc)) AS DATE) AS date, c.XDSegID, c.response_time_sec,
       r.County, r.FRC, coalesce(w.n, 0) AS n_reports, coalesce(w.labels, []) AS descriptions,
       nr.measurement_tstamp, nr.delta_sec, nr.speed, nr.congestion
FROM cur c LEFT JOIN roads r ON r.XDSegID = c.XDSegID
LEFT JOIN w ON w.h = epoch_us(c.time_utc) // 3600000000
LEFT JOIN nr ON nr.incident_id = c.incident_id
