-- Final result of the running daily means: rows and mean response per segment and UTC day window.
SELECT XDSegID,
       timezone('UTC', CAST(CAST(timezone('UTC', time_utc) AS DATE) AS TIMESTAMP)) AS window_start,
       timezone('UTC', CAST(CAST(timezone('UTC', time_utc) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY) AS window_end,
       count(*) AS n_rows, avg(response_time_sec) AS avg_response_time_sec
FROM incidents GROUP BY 1, 2, 3
