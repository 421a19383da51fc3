-- Rows and mean response per segment and UTC day, each row once.
SELECT XDSegID, CAST(timezone('UTC', time_utc) AS DATE) AS date, count(*) AS n_rows,
       avg(response_time_sec) AS avg_response_time_sec
FROM incidents GROUP BY 1, 2
