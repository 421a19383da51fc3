-- Incident numbers on two or more rows.
SELECT incident_id, count(*) AS n_rows, count(DISTINCT load_time) AS n_versions,
       min(load_time) AS first_load, max(load_time) AS last_load,
       count(DISTINCT response_time_sec) AS n_responses
FROM incidents GROUP BY incident_id HAVING count(*) >= 2
