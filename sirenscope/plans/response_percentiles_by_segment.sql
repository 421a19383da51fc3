-- Nearest-rank median and 90th percentile per segment over current incidents.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
m AS (
  SELECT XDSegID, response_time_sec AS v,
         row_number() OVER (PARTITION BY XDSegID ORDER BY response_time_sec) AS r,
         count(*) OVER (PARTITION BY XDSegID) AS n
  FROM cur WHERE XDSegID IS NOT NULL AND response_time_sec IS NOT NULL)
SELECT XDSegID, max(n) AS n_measured,
       min(v) FILTER (WHERE 2 * r >= n) AS median_sec,
       min(v) FILTER (WHERE 10 * r >= 9 * n) AS p90_sec,
       max(v) AS max_sec
FROM m GROUP BY XDSegID
