-- Every Davidson vertex with every daily mean of its segment.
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
  FROM i LEFT JOIN w ON i.date = w.date AND i.hour = w.hour),
md AS (SELECT XDSegID, date, avg(response_time_sec) AS m FROM p GROUP BY XDSegID, date),
l AS (SELECT XDSegID, geometry FROM roads WHERE County = 'DAVIDSON' AND len(geometry) > 0),
v AS (
  SELECT XDSegID, CAST(k - 1 AS INTEGER) AS vertex_idx, geometry[k].lon AS lon, geometry[k].lat AS lat
  FROM (SELECT XDSegID, geometry, unnest(generate_series(1, len(geometry))) AS k FROM l))
SELECT v.XDSegID, v.vertex_idx, v.lon, v.lat, md.date, CAST(epoch(md.date) AS BIGINT) AS epoch,
       md.m AS avg_response_time_sec
FROM md JOIN v ON md.XDSegID = v.XDSegID
