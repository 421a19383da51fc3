-- Mean response per segment and UTC day over the incident-weather pairs.
WITH i AS (
  SELECT *, CAST(timezone('UTC', time_utc) AS DATE) AS date,
         CAST(hour(timezone('UTC', time_utc)) AS INTEGER) AS hour
  FROM incidents),
w AS (
  SELECT station_id, timestamp_utc, description,
         CAST(timezone('UTC', timestamp_utc) AS DATE) AS date,
         CAST(hour(timezone('UTC', timestamp_utc)) AS INTEGER) AS hour
  FROM weather WHERE station_id IN ('KBNA', 'KJWN')),
p AS (
  SELECT i.incident_id, i.XDSegID, i.response_time_sec, i.time_utc, i.date, i.hour, w.description
  FROM i LEFT JOIN w ON i.date = w.date AND i.hour = w.hour)
SELECT XDSegID, date, avg(response_time_sec) AS avg_response_time_sec FROM p GROUP BY XDSegID, date
