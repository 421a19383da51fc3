-- Distinct reports whose trimmed description matches a label ignoring case, relabelled, with UTC date and hour.
WITH labels(label) AS (VALUES ('Scattered clouds'), ('Few clouds'), ('Broken clouds'), ('Overcast clouds'),
                              ('Light rain'), ('Moderate rain'), ('Heavy rain'), ('Clear Sky'), ('Mix snow/rain'),
                              ('Light snow'), ('Heavy snow'), ('Snow'))
SELECT DISTINCT w.station_id, w.timestamp_utc, l.label AS description, w.temperature_c, w.dew_point_c,
       w.wind_speed_kmh, w.visibility_km, w.precip_mm, w.raw_report,
       CAST(timezone('UTC', w.timestamp_utc) AS DATE) AS date,
       CAST(hour(timezone('UTC', w.timestamp_utc)) AS INTEGER) AS hour
FROM weather w JOIN labels l ON lower(trim(w.description, E' \t\n\r')) = lower(l.label)
