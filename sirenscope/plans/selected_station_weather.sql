-- Reports of the two selected stations with UTC date and hour.
SELECT *,
       CAST(timezone('UTC', timestamp_utc) AS DATE) AS date,
       CAST(hour(timezone('UTC', timestamp_utc)) AS INTEGER) AS hour
FROM weather
WHERE station_id IN ('KBNA', 'KJWN')
