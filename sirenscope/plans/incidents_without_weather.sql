-- Current incidents without a selected report in their UTC hour.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT incident_id, time_utc, CAST(timezone('UTC', time_utc) AS DATE) AS date,
       CAST(hour(timezone('UTC', time_utc)) AS INTEGER) AS hour
FROM cur c
WHERE NOT EXISTS (
  SELECT 1 FROM weather w
  WHERE w.station_id IN ('KBNA', 'KJWN') AND date_trunc('hour', timezone('UTC', w.timestamp_utc)) = date_trunc('hour', timezone('UTC', c.time_utc)))
