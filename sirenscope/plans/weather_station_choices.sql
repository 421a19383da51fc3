-- Incidents covered, and with disagreeing labels, for each choice among three stations.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
choices(choice, ids) AS (VALUES
  ('723271-99999', ['723271-99999']), ('KBNA', ['KBNA']), ('KJWN', ['KJWN']),
  ('723271-99999+KBNA', ['723271-99999', 'KBNA']), ('723271-99999+KJWN', ['723271-99999', 'KJWN']),
  ('KBNA+KJWN', ['KBNA', 'KJWN']), ('723271-99999+KBNA+KJWN', ['723271-99999', 'KBNA', 'KJWN'])),
p AS (
  SELECT choice, incident_id, count(DISTINCT lower(trim(description))) AS labels
  FROM choices JOIN weather w ON list_contains(ids, w.station_id)
  JOIN cur c ON epoch_us(c.time_utc) // 3600000000 = epoch_us(w.timestamp_utc) // 3600000000
  GROUP BY ALL)
SELECT choice, count(incident_id) AS n_covered, count(*) FILTER (labels > 1) AS n_conflicting
FROM choices LEFT JOIN p USING (choice) GROUP BY choice
