-- Markers of both response maps per web map tile, each zoom level computed from the markers themselves.
WITH p AS (
  SELECT i.XDSegID, CAST(timezone('UTC', i.time_utc) AS DATE) AS date, w.description, i.response_time_sec AS r
  FROM incidents i LEFT JOIN weather w ON w.station_id IN ('KBNA', 'KJWN')
    AND epoch_us(w.timestamp_utc) // 3600000000 = epoch_us(i.time_utc) // 3600000000),
m AS (
  SELECT 'date' AS map, XDSegID, date, NULL::VARCHAR AS description, avg(r) AS r FROM p GROUP BY XDSegID, date
  UNION ALL SELECT 'weather', XDSegID, NULL, description, avg(r) FROM p GROUP BY XDSegID, description),
v AS (SELECT XDSegID, unnest(geometry) AS g FROM roads WHERE County = 'DAVIDSON' AND len(geometry) > 0),
u AS (SELECT XDSegID, (g.lon + 180) / 360 AS x, (1 - ln(tan(radians(g.lat)) + 1 / cos(radians(g.lat))) / pi()) / 2 AS y
      FROM v WHERE g.lon IS NOT NULL AND g.lat BETWEEN -89 AND 89),
t AS (SELECT m.map, z AS zoom, CAST(floor(u.x * pow(2, z)) AS BIGINT) AS tile_x, CAST(floor(u.y * pow(2, z)) AS BIGINT) AS tile_y, m.date, m.description, m.r
      FROM m JOIN u USING (XDSegID) CROSS JOIN range(20) AS s(z) WHERE u.x >= 0 AND u.x < 1 AND u.y >= 0 AND u.y < 1)
SELECT map, CAST(zoom AS INTEGER) AS zoom, tile_x, tile_y, date, description, count(*) AS n_markers, count(r) AS n_measured, avg(r) AS avg_response_time_sec
FROM t GROUP BY map, zoom, tile_x, tile_y, date, description
