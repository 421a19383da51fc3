-- Mean response per road class and standard weather label over the pairing of current incidents.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
labels(label) AS (VALUES ('Scattered clouds'), ('Few clouds'), ('Broken clouds'), ('Overcast clouds'),
                         ('Light rain'), ('Moderate rain'), ('Heavy rain'), ('Clear Sky'), ('Mix snow/rain'),
                         ('Light snow'), ('Heavy snow'), ('Snow')),
w AS (SELECT l.label AS description, date_trunc('hour', timezone('UTC', w.timestamp_utc)) AS h
      FROM weather w LEFT JOIN labels l ON lower(regexp_replace(w.description, '^\s+|\s+$', '', 'g')) = lower(l.label)
      WHERE w.station_id IN ('KBNA', 'KJWN')),
p AS (SELECT r.FRC, c.response_time_sec, w.description
      FROM cur c JOIN roads r ON c.XDSegID = r.XDSegID
      LEFT JOIN w ON w.h = date_trunc('hour', timezone('UTC', c.time_utc)))
SELECT FRC, description, count(*) AS n_pairs, count(response_time_sec) AS n_measured,
       avg(response_time_sec) AS avg_response_time_sec
FROM p GROUP BY FRC, description
