-- Current incidents and mean response per UTC hour of day.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT CAST(hour(timezone('UTC', time_utc)) AS INTEGER) AS hour, count(*) AS n_incidents, avg(response_time_sec) AS avg_response_time_sec FROM cur GROUP BY 1
