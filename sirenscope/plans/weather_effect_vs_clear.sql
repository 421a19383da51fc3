-- Mean response per standard label and its difference from the Clear Sky mean.
WITH w AS (SELECT description, date_trunc('hour', timezone('UTC', timestamp_utc)) AS h
           FROM weather WHERE station_id IN ('KBNA', 'KJWN')),
p AS (SELECT i.response_time_sec, w.description
      FROM incidents i JOIN w ON w.h = date_trunc('hour', timezone('UTC', i.time_utc))
      WHERE w.description IN ('Scattered clouds', 'Few clouds', 'Broken clouds', 'Overcast clouds', 'Light rain',
                              'Moderate rain', 'Heavy rain', 'Clear Sky', 'Mix snow/rain', 'Light snow',
                              'Heavy snow', 'Snow')),
g AS (SELECT description, count(*) AS n_pairs, count(response_time_sec) AS n_measured,
             avg(response_time_sec) AS avg_response_time_sec FROM p GROUP BY description)
SELECT g.*, g.avg_response_time_sec - (SELECT max(avg_response_time_sec) FROM g WHERE description = 'Clear Sky')
       AS diff_vs_clear_sec
FROM g
