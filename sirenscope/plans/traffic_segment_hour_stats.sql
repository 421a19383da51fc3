-- Valid speed and congestion statistics per segment and UTC date and hour.
SELECT xd_id, CAST(timezone('UTC', measurement_tstamp) AS DATE) AS date,
       CAST(hour(timezone('UTC', measurement_tstamp)) AS INTEGER) AS hour,
       count(*) AS n_readings, avg(speed) AS avg_speed, min(speed) AS min_speed, max(speed) AS max_speed,
       avg(congestion) AS avg_congestion
FROM traffic WHERE speed > 0 GROUP BY 1, 2, 3
