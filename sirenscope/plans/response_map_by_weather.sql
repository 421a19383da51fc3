-- Weather-map markers for 'Clear Sky' with scaled sizes.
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
mw AS (SELECT XDSegID, description, avg(response_time_sec) AS m FROM p GROUP BY XDSegID, description),
l AS (SELECT XDSegID, geometry FROM roads WHERE County = 'DAVIDSON' AND len(geometry) > 0),
v AS (
  SELECT XDSegID, CAST(k - 1 AS INTEGER) AS vertex_idx, geometry[k].lon AS lon, geometry[k].lat AS lat
  FROM (SELECT XDSegID, geometry, unnest(generate_series(1, len(geometry))) AS k FROM l)),
rows AS (
  SELECT v.XDSegID, v.vertex_idx, v.lon, v.lat, mw.description, mw.m AS avg_response_time_sec
  FROM mw JOIN v ON mw.XDSegID = v.XDSegID
  WHERE mw.description = 'Clear Sky'),
e AS (SELECT min(avg_response_time_sec) AS lo, max(avg_response_time_sec) AS hi FROM rows),
s AS (SELECT rows.*, CASE WHEN e.hi > e.lo THEN (avg_response_time_sec - e.lo) / (e.hi - e.lo) * 8.0 + 2.0 END AS z
      FROM rows, e)
SELECT XDSegID, vertex_idx, lon, lat, description, avg_response_time_sec,
       CASE WHEN z > 0 THEN z ELSE 0.0 END AS marker_size
FROM s
