-- Final result of the streamed matching: nearest valid reading within 300 s per incident version.
WITH v AS (SELECT DISTINCT incident_id, load_time, time_utc, XDSegID FROM incidents WHERE XDSegID IS NOT NULL)
SELECT v.incident_id, v.load_time, v.time_utc, v.XDSegID, t.measurement_tstamp,
       epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(v.time_utc) // 1000000 AS delta_sec,
       t.speed, t.congestion
FROM v JOIN traffic t ON t.xd_id = v.XDSegID AND t.speed > 0
WHERE abs(epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(v.time_utc) // 1000000) <= 300
QUALIFY row_number() OVER (PARTITION BY v.incident_id, v.load_time
                           ORDER BY abs(delta_sec), t.measurement_tstamp, t.speed, t.congestion NULLS LAST) = 1
