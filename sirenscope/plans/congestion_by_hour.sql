-- City-wide mean congestion per UTC date and hour over all rows.
SELECT CAST(timezone('UTC', measurement_tstamp) AS DATE) AS date,
       CAST(hour(timezone('UTC', measurement_tstamp)) AS INTEGER) AS hour,
       avg(congestion) AS avg_congestion, count(*) AS n_rows
FROM traffic GROUP BY 1, 2
