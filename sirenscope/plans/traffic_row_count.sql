-- Rows, valid readings, segments and time span of traffic.
SELECT count(*) AS n_rows, count(*) FILTER (WHERE speed > 0) AS n_valid, count(DISTINCT xd_id) AS n_segments,
       min(measurement_tstamp) AS first_tstamp, max(measurement_tstamp) AS last_tstamp
FROM traffic
