-- Ten segments with the most current incidents.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, XDSegID) AS INTEGER) AS rank, XDSegID, count(*) AS n_incidents
FROM cur WHERE XDSegID IS NOT NULL GROUP BY XDSegID
ORDER BY rank LIMIT 10
