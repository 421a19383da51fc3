-- Per segment: mean response under precipitation against dry weather, segments with 5 measured pairs in each.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
labels(label) AS (VALUES ('Scattered clouds'), ('Few clouds'), ('Broken clouds'), ('Overcast clouds'),
                         ('Light rain'), ('Moderate rain'), ('Heavy rain'), ('Clear Sky'), ('Mix snow/rain'),
                         ('Light snow'), ('Heavy snow'), ('Snow')),
w AS (SELECT l.label AS description, date_trunc('hour', timezone('UTC', w.timestamp_utc)) AS h
      FROM weather w JOIN labels l ON lower(regexp_replace(w.description, '^\s+|\s+$', '', 'g')) = lower(l.label)
      WHERE w.station_id IN ('KBNA', 'KJWN')),
p AS (SELECT c.XDSegID, c.response_time_sec,
             w.description IN ('Light rain', 'Moderate rain', 'Heavy rain', 'Mix snow/rain', 'Light snow',
                               'Heavy snow', 'Snow') AS wet
      FROM cur c JOIN w ON w.h = date_trunc('hour', timezone('UTC', c.time_utc))
      WHERE c.XDSegID IS NOT NULL),
g AS (SELECT XDSegID,
             count(response_time_sec) FILTER (WHERE NOT wet) AS n_dry,
             avg(response_time_sec) FILTER (WHERE NOT wet) AS avg_dry_sec,
             count(response_time_sec) FILTER (WHERE wet) AS n_wet,
             avg(response_time_sec) FILTER (WHERE wet) AS avg_wet_sec
      FROM p GROUP BY XDSegID)
SELECT *, avg_wet_sec - avg_dry_sec AS wet_minus_dry_sec FROM g WHERE n_dry >= 5 AND n_wet >= 5
