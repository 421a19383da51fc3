-- Monthly count and mean response of current incidents.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT CAST(date_trunc('month', timezone('UTC', time_utc)) AS DATE) AS month, count(*) AS n_incidents, count(response_time_sec) AS n_measured, avg(response_time_sec) AS avg_response_time_sec FROM cur GROUP BY 1
