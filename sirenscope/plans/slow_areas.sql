-- Mean response around each cell of a hundredth of a degree, against that of all current incidents.
WITH cur AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY load_time DESC) = 1),
i AS (SELECT CAST(floor(round(latitude * 1000000) / 10000) AS BIGINT) AS cell_y, CAST(floor(round(longitude * 1000000) / 10000) AS BIGINT) AS cell_x,
             response_time_sec AS r
      FROM cur WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND response_time_sec BETWEEN 0 AND 7200),
t AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(r) AS m, stddev_pop(r) AS s FROM i),
c AS (SELECT cell_y, cell_x, count(*) AS n_incidents FROM i GROUP BY cell_y, cell_x),
a AS (SELECT c.cell_y, c.cell_x, c.n_incidents, count(*) AS n_around, avg(i.r) AS avg_around_sec
      FROM c JOIN i ON abs(i.cell_y - c.cell_y) <= 1 AND abs(i.cell_x - c.cell_x) <= 1 GROUP BY ALL),
d AS (SELECT a.*, t.m, CASE WHEN t.n > 1 THEN t.s * sqrt((t.n * n_around - n_around * n_around) / (t.n - 1)) END AS d FROM a, t)
SELECT cell_y, cell_x, n_incidents, n_around, avg_around_sec, n_around * (avg_around_sec - m) / nullif(d, 0) AS z_score FROM d
