-- Hours inside each selected station's span without a report of that station.
WITH r AS (SELECT DISTINCT station_id, date_trunc('hour', timezone('UTC', timestamp_utc)) AS h
           FROM weather WHERE station_id IN ('KBNA', 'KJWN')),
span AS (SELECT station_id, min(h) AS a, max(h) AS b FROM r GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS h FROM span)
SELECT g.station_id, timezone('UTC', g.h) AS hour_start,
       EXISTS (SELECT 1 FROM r o WHERE o.h = g.h AND o.station_id <> g.station_id) AS other_reported
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM r s WHERE s.station_id = g.station_id AND s.h = g.h)
