-- Segment and instant pairs on two or more traffic rows.
WITH d AS (SELECT *, count(*) AS copies FROM traffic GROUP BY ALL)
SELECT xd_id, measurement_tstamp, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       min(speed) AS min_speed, max(speed) AS max_speed
FROM d GROUP BY xd_id, measurement_tstamp HAVING sum(copies) >= 2
