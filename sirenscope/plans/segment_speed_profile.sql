-- Valid readings and mean speed per segment, UTC ISO weekday and hour.
SELECT xd_id, CAST(isodow(timezone('UTC', measurement_tstamp)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', measurement_tstamp)) AS INTEGER) AS hour,
       count(*) AS n_readings, avg(speed) AS avg_speed
FROM traffic WHERE speed > 0 GROUP BY 1, 2, 3
