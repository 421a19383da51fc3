-- Pairs, distinct incidents and mean response per exact label over the incident-weather pairs.
WITH w AS (SELECT description, date_trunc('hour', timezone('UTC', timestamp_utc)) AS h
           FROM weather WHERE station_id IN ('KBNA', 'KJWN')),
p AS (SELECT i.incident_id, i.response_time_sec, w.description
      FROM incidents i LEFT JOIN w ON w.h = date_trunc('hour', timezone('UTC', i.time_utc)))
SELECT description, count(*) AS n_pairs, count(DISTINCT incident_id) AS n_incidents,
       avg(response_time_sec) AS avg_response_time_sec
FROM p GROUP BY description
