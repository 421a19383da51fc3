-- Exact labels of the selected stations with report and distinct-hour counts.
SELECT description, count(*) AS n_reports, count(DISTINCT date_trunc('hour', timezone('UTC', timestamp_utc))) AS n_hours
FROM weather WHERE station_id IN ('KBNA', 'KJWN') GROUP BY description
