-- First 20 incidents rows by incident_id and load_time.
SELECT * FROM incidents ORDER BY incident_id, load_time LIMIT 20
