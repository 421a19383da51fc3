-- Ten slowest segments among those with at least 20 measured current incidents.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY avg(response_time_sec) DESC, XDSegID) AS INTEGER) AS rank, XDSegID,
       count(response_time_sec) AS n_measured, avg(response_time_sec) AS avg_response_time_sec
FROM cur WHERE XDSegID IS NOT NULL GROUP BY XDSegID HAVING count(response_time_sec) >= 20
ORDER BY rank LIMIT 10
