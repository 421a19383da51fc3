-- Reports, distinct labels and corrections per station and UTC date and hour.
SELECT station_id, CAST(timezone('UTC', timestamp_utc) AS DATE) AS date,
       CAST(hour(timezone('UTC', timestamp_utc)) AS INTEGER) AS hour,
       count(*) AS n_reports, count(DISTINCT description) AS n_labels,
       coalesce(bool_or(raw_report LIKE '% COR'), false) AS has_correction
FROM weather GROUP BY 1, 2, 3
