-- Every incidents row with every valid reading of its segment within 300 s either way.
SELECT i.incident_id, i.time_utc, i.XDSegID, i.response_time_sec, t.measurement_tstamp,
       epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(i.time_utc) // 1000000 AS delta_sec,
       t.speed, t.congestion
FROM incidents i JOIN traffic t ON t.xd_id = i.XDSegID AND t.speed > 0
WHERE epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(i.time_utc) // 1000000 BETWEEN -300 AND 300
