-- Every incidents row with its UTC date and hour.
SELECT *,
       CAST(timezone('UTC', time_utc) AS DATE) AS date,
       CAST(hour(timezone('UTC', time_utc)) AS INTEGER) AS hour
FROM incidents
