-- Current incidents and mean response per exact County.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT r.County, count(*) AS n_incidents, avg(c.response_time_sec) AS avg_response_time_sec FROM cur c JOIN roads r ON c.XDSegID = r.XDSegID GROUP BY r.County
