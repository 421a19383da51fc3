-- Accepted incident rows (segment and non-negative response present), one per version, with UTC date.
SELECT DISTINCT *, CAST(timezone('UTC', time_utc) AS DATE) AS date
FROM incidents
WHERE XDSegID IS NOT NULL AND response_time_sec IS NOT NULL AND response_time_sec >= 0
