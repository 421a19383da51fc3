-- Mean response per label; incidents without a report in their hour take those of the hour before.
WITH w AS (SELECT epoch_us(timestamp_utc) // 3600000000 AS h, description FROM weather WHERE station_id IN ('KBNA', 'KJWN')),
i AS (SELECT incident_id, response_time_sec, epoch_us(time_utc) // 3600000000 AS h FROM incidents),
p AS (
  SELECT i.*, w.description, 0 AS filled FROM i JOIN w USING (h)
  UNION ALL
  SELECT i.*, w.description, CAST(w.h IS NOT NULL AS INT) FROM i LEFT JOIN w ON w.h = i.h - 1
  WHERE NOT EXISTS (SELECT 1 FROM w own WHERE own.h = i.h))
SELECT description, count(*) AS n_pairs, CAST(sum(filled) AS BIGINT) AS n_filled, count(DISTINCT incident_id) AS n_incidents,
       avg(response_time_sec) AS avg_response_time_sec
FROM p GROUP BY description
