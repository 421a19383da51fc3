-- Current incidents and response statistics per number of units dispatched.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
r AS (SELECT unit_count, response_time_sec AS v,
             row_number() OVER (PARTITION BY unit_count ORDER BY response_time_sec) AS k,
             count(response_time_sec) OVER (PARTITION BY unit_count) AS n
      FROM cur)
SELECT unit_count, count(*) AS n_incidents, count(v) AS n_measured, avg(v) AS avg_response_time_sec,
       min(v) FILTER (WHERE v IS NOT NULL AND 2 * k >= n) AS median_sec
FROM r GROUP BY unit_count
