-- Final result of the running speed windows: valid readings per segment and aligned 15-minute window.
SELECT xd_id,
       timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', measurement_tstamp))) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 15 MINUTE, timezone('UTC', measurement_tstamp)) + INTERVAL 15 MINUTE) AS window_end,
       count(*) AS n_readings, avg(speed) AS avg_speed, min(speed) AS min_speed, avg(congestion) AS avg_congestion
FROM traffic WHERE speed > 0 GROUP BY 1, 2, 3
