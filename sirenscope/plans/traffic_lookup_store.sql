-- Traffic rows of segment 402118450, of the seven UTC days from 2021-07-12 on, and of both.
WITH t AS (
  SELECT *, xd_id = 402118450 AS mine,
         measurement_tstamp >= TIMESTAMPTZ '2021-07-12 00:00:00+00' AND measurement_tstamp < TIMESTAMPTZ '2021-07-19 00:00:00+00' AS inside
  FROM traffic)
SELECT 'segment' AS request, * EXCLUDE (mine, inside) FROM t WHERE mine
UNION ALL SELECT 'period', * EXCLUDE (mine, inside) FROM t WHERE inside
UNION ALL SELECT 'both', * EXCLUDE (mine, inside) FROM t WHERE mine AND inside
