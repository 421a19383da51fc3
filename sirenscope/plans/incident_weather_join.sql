-- Every incidents row with every selected report of the same UTC date and hour.
WITH i AS (
  SELECT incident_id, time_utc, XDSegID, response_time_sec,
         CAST(timezone('UTC', time_utc) AS DATE) AS date,
         CAST(hour(timezone('UTC', time_utc)) AS INTEGER) AS hour
  FROM incidents),
w AS (
  SELECT station_id, timestamp_utc, description,
         CAST(timezone('UTC', timestamp_utc) AS DATE) AS date,
         CAST(hour(timezone('UTC', timestamp_utc)) AS INTEGER) AS hour
  FROM weather WHERE station_id IN ('KBNA', 'KJWN'))
SELECT i.incident_id, i.time_utc, i.XDSegID, i.response_time_sec, i.date, i.hour,
       w.station_id, w.timestamp_utc, w.description
FROM i LEFT JOIN w ON i.date = w.date AND i.hour = w.hour
