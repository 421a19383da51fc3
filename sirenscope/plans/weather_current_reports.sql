-- One report per station and instant, corrections first, then the greatest raw report.
SELECT station_id, timestamp_utc, description, temperature_c, dew_point_c, wind_speed_kmh, visibility_km,
       precip_mm, raw_report
FROM weather
QUALIFY row_number() OVER (PARTITION BY station_id, timestamp_utc
                           ORDER BY raw_report LIKE '% COR' DESC, raw_report DESC, description DESC NULLS LAST,
                                    temperature_c DESC NULLS LAST, dew_point_c DESC NULLS LAST,
                                    wind_speed_kmh DESC NULLS LAST, visibility_km DESC NULLS LAST,
                                    precip_mm DESC NULLS LAST) = 1
