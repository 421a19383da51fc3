-- Type and fill of every column of the four input tables.
SELECT 'incidents' AS table_name, 'incident_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) AS n_rows, count(incident_id) AS non_null FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'time_utc' AS column_name, 2 AS position, 'timestamp' AS data_type, count(*) AS n_rows, count(time_utc) AS non_null FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'XDSegID' AS column_name, 3 AS position, 'bigint' AS data_type, count(*) AS n_rows, count(XDSegID) AS non_null FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'response_time_sec' AS column_name, 4 AS position, 'double' AS data_type, count(*) AS n_rows, count(response_time_sec) AS non_null FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'latitude' AS column_name, 5 AS position, 'double' AS data_type, count(*) AS n_rows, count(latitude) AS non_null FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'longitude' AS column_name, 6 AS position, 'double' AS data_type, count(*) AS n_rows, count(longitude) AS non_null FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'call_type' AS column_name, 7 AS position, 'string' AS data_type, count(*) AS n_rows, count(call_type) AS non_null FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'unit_count' AS column_name, 8 AS position, 'int' AS data_type, count(*) AS n_rows, count(unit_count) AS non_null FROM incidents
UNION ALL
SELECT 'incidents' AS table_name, 'load_time' AS column_name, 9 AS position, 'timestamp' AS data_type, count(*) AS n_rows, count(load_time) AS non_null FROM incidents
UNION ALL
SELECT 'weather' AS table_name, 'station_id' AS column_name, 1 AS position, 'string' AS data_type, count(*) AS n_rows, count(station_id) AS non_null FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'timestamp_utc' AS column_name, 2 AS position, 'timestamp' AS data_type, count(*) AS n_rows, count(timestamp_utc) AS non_null FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'description' AS column_name, 3 AS position, 'string' AS data_type, count(*) AS n_rows, count(description) AS non_null FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'temperature_c' AS column_name, 4 AS position, 'double' AS data_type, count(*) AS n_rows, count(temperature_c) AS non_null FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'dew_point_c' AS column_name, 5 AS position, 'double' AS data_type, count(*) AS n_rows, count(dew_point_c) AS non_null FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'wind_speed_kmh' AS column_name, 6 AS position, 'double' AS data_type, count(*) AS n_rows, count(wind_speed_kmh) AS non_null FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'visibility_km' AS column_name, 7 AS position, 'double' AS data_type, count(*) AS n_rows, count(visibility_km) AS non_null FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'precip_mm' AS column_name, 8 AS position, 'double' AS data_type, count(*) AS n_rows, count(precip_mm) AS non_null FROM weather
UNION ALL
SELECT 'weather' AS table_name, 'raw_report' AS column_name, 9 AS position, 'string' AS data_type, count(*) AS n_rows, count(raw_report) AS non_null FROM weather
UNION ALL
SELECT 'traffic' AS table_name, 'xd_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) AS n_rows, count(xd_id) AS non_null FROM traffic
UNION ALL
SELECT 'traffic' AS table_name, 'measurement_tstamp' AS column_name, 2 AS position, 'timestamp' AS data_type, count(*) AS n_rows, count(measurement_tstamp) AS non_null FROM traffic
UNION ALL
SELECT 'traffic' AS table_name, 'speed' AS column_name, 3 AS position, 'double' AS data_type, count(*) AS n_rows, count(speed) AS non_null FROM traffic
UNION ALL
SELECT 'traffic' AS table_name, 'average_speed' AS column_name, 4 AS position, 'double' AS data_type, count(*) AS n_rows, count(average_speed) AS non_null FROM traffic
UNION ALL
SELECT 'traffic' AS table_name, 'reference_speed' AS column_name, 5 AS position, 'double' AS data_type, count(*) AS n_rows, count(reference_speed) AS non_null FROM traffic
UNION ALL
SELECT 'traffic' AS table_name, 'travel_time_seconds' AS column_name, 6 AS position, 'double' AS data_type, count(*) AS n_rows, count(travel_time_seconds) AS non_null FROM traffic
UNION ALL
SELECT 'traffic' AS table_name, 'confidence_score' AS column_name, 7 AS position, 'double' AS data_type, count(*) AS n_rows, count(confidence_score) AS non_null FROM traffic
UNION ALL
SELECT 'traffic' AS table_name, 'cvalue' AS column_name, 8 AS position, 'double' AS data_type, count(*) AS n_rows, count(cvalue) AS non_null FROM traffic
UNION ALL
SELECT 'traffic' AS table_name, 'congestion' AS column_name, 9 AS position, 'double' AS data_type, count(*) AS n_rows, count(congestion) AS non_null FROM traffic
UNION ALL
SELECT 'roads' AS table_name, 'XDSegID' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) AS n_rows, count(XDSegID) AS non_null FROM roads
UNION ALL
SELECT 'roads' AS table_name, 'RoadName' AS column_name, 2 AS position, 'string' AS data_type, count(*) AS n_rows, count(RoadName) AS non_null FROM roads
UNION ALL
SELECT 'roads' AS table_name, 'County' AS column_name, 3 AS position, 'string' AS data_type, count(*) AS n_rows, count(County) AS non_null FROM roads
UNION ALL
SELECT 'roads' AS table_name, 'FRC' AS column_name, 4 AS position, 'int' AS data_type, count(*) AS n_rows, count(FRC) AS non_null FROM roads
UNION ALL
SELECT 'roads' AS table_name, 'Miles' AS column_name, 5 AS position, 'double' AS data_type, count(*) AS n_rows, count(Miles) AS non_null FROM roads
UNION ALL
SELECT 'roads' AS table_name, 'Lanes' AS column_name, 6 AS position, 'int' AS data_type, count(*) AS n_rows, count(Lanes) AS non_null FROM roads
UNION ALL
SELECT 'roads' AS table_name, 'Bearing' AS column_name, 7 AS position, 'string' AS data_type, count(*) AS n_rows, count(Bearing) AS non_null FROM roads
UNION ALL
SELECT 'roads' AS table_name, 'geometry' AS column_name, 8 AS position, 'array<struct<lon:double,lat:double>>' AS data_type, count(*) AS n_rows, count(geometry) AS non_null FROM roads
