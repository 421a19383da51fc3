-- Current incidents and response statistics per trimmed, upper-cased call type.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
c AS (SELECT upper(regexp_replace(call_type, '^\s+|\s+$', '', 'g')) AS call_type, response_time_sec FROM cur),
r AS (SELECT call_type, response_time_sec AS v,
             row_number() OVER (PARTITION BY call_type ORDER BY response_time_sec) AS k,
             count(response_time_sec) OVER (PARTITION BY call_type) AS n
      FROM c)
SELECT call_type, count(*) AS n_incidents, count(v) AS n_measured, avg(v) AS avg_response_time_sec,
       min(v) FILTER (WHERE v IS NOT NULL AND 2 * k >= n) AS median_sec
FROM r GROUP BY call_type
