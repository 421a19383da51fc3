-- Distinct incident versions loaded more than a day after the incident.
SELECT DISTINCT incident_id, time_utc, load_time,
       CAST((epoch_us(load_time) - epoch_us(time_utc)) // 1000000 AS BIGINT) AS lateness_sec
FROM incidents WHERE epoch_us(load_time) - epoch_us(time_utc) > CAST(86400 AS BIGINT) * 1000000
