-- Mean congestion and speed per exact label, pairing valid readings with same-hour reports.
WITH w AS (SELECT description, date_trunc('hour', timezone('UTC', timestamp_utc)) AS h
           FROM weather WHERE station_id IN ('KBNA', 'KJWN')),
p AS (SELECT t.speed, t.congestion, w.description
      FROM traffic t LEFT JOIN w ON w.h = date_trunc('hour', timezone('UTC', t.measurement_tstamp))
      WHERE t.speed > 0)
SELECT description, count(*) AS n_pairs, avg(congestion) AS avg_congestion, avg(speed) AS avg_speed
FROM p GROUP BY description
