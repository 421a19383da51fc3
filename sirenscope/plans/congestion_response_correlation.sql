-- Per road class: correlation of nearest-reading congestion with response time.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
nr AS (
  SELECT c.incident_id, c.XDSegID, c.response_time_sec, t.congestion
  FROM cur c JOIN traffic t ON t.xd_id = c.XDSegID AND t.speed > 0
  WHERE abs(epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000) <= 300
  QUALIFY row_number() OVER (PARTITION BY c.incident_id
                             ORDER BY abs(epoch_us(t.measurement_tstamp) // 1000000 - epoch_us(c.time_utc) // 1000000),
                                      t.measurement_tstamp, t.speed, t.congestion NULLS LAST) = 1)
SELECT r.FRC, count(*) AS n_pairs, corr(nr.congestion, nr.response_time_sec) AS corr_congestion_response,
       avg(nr.congestion) AS avg_congestion, avg(nr.response_time_sec) AS avg_response_time_sec
FROM nr JOIN roads r ON nr.XDSegID = r.XDSegID
WHERE nr.congestion IS NOT NULL AND nr.response_time_sec IS NOT NULL
GROUP BY r.FRC
