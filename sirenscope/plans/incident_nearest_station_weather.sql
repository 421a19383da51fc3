-- Every incident row with the reports, in its UTC hour, of the nearest located station that reported then.
WITH i AS (SELECT row_number() OVER () AS n, * FROM incidents),
r AS (SELECT w.station_id, w.timestamp_utc, w.description, s.latitude, s.longitude
      FROM weather w JOIN stations s USING (station_id) WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL),
p AS (SELECT i.n, r.station_id, r.timestamp_utc, r.description,
             2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(r.latitude - i.latitude) / 2), 2)
               + cos(radians(i.latitude)) * cos(radians(r.latitude)) * pow(sin(radians(r.longitude - i.longitude) / 2), 2)))) AS distance_km
      FROM i JOIN r ON floor(epoch(i.time_utc) / 3600) = floor(epoch(r.timestamp_utc) / 3600)
      WHERE i.latitude IS NOT NULL AND i.longitude IS NOT NULL),
best AS (SELECT * FROM p QUALIFY rank() OVER (PARTITION BY n ORDER BY distance_km, station_id) = 1)
SELECT i.incident_id, i.time_utc, i.XDSegID, i.response_time_sec, b.station_id, b.distance_km, b.timestamp_utc, b.description
FROM i LEFT JOIN best b USING (n)
