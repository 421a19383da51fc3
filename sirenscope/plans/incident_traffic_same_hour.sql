-- Every incidents row with every valid reading of its segment in the same UTC date and hour.
SELECT i.incident_id, i.time_utc, i.XDSegID, i.response_time_sec, t.measurement_tstamp, t.speed, t.congestion
FROM incidents i JOIN traffic t
  ON t.xd_id = i.XDSegID AND t.speed > 0
 AND date_trunc('hour', timezone('UTC', t.measurement_tstamp)) = date_trunc('hour', timezone('UTC', i.time_utc))
