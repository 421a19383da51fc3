-- Current incidents that cannot reach a map, with the first failing reason.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT * FROM (
  SELECT c.incident_id, c.XDSegID,
         CASE WHEN c.XDSegID IS NULL THEN 'no_segment'
              WHEN r.XDSegID IS NULL THEN 'unknown_segment'
              WHEN r.geometry IS NULL OR len(r.geometry) = 0 THEN 'no_geometry' END AS reason
  FROM cur c LEFT JOIN roads r ON c.XDSegID = r.XDSegID)
WHERE reason IS NOT NULL
