-- Means over current incidents paired with the selected stations' reports of their hour, computed in one go.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
p AS (
  SELECT c.XDSegID, CAST(timezone('UTC', c.time_utc) AS DATE) AS date, w.description, c.response_time_sec AS r
  FROM cur c LEFT JOIN weather w ON w.station_id IN ('KBNA', 'KJWN')
    AND epoch_us(w.timestamp_utc) // 3600000000 = epoch_us(c.time_utc) // 3600000000)
SELECT 'day' AS mean, XDSegID, date, NULL::VARCHAR AS description, count(*) AS n_pairs, count(r) AS n_measured, avg(r) AS avg_response_time_sec
FROM p GROUP BY XDSegID, date
UNION ALL
SELECT 'weather', XDSegID, NULL, description, count(*), count(r), avg(r) FROM p GROUP BY XDSegID, description
