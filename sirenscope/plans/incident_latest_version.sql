-- The latest loaded version of each incident.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1)
SELECT * FROM cur
