-- Best cut of each segment's daily congestion levels in two, each level freed of the usual weekly pattern.
WITH r AS (SELECT xd_id, CAST(timezone('UTC', measurement_tstamp) AS DATE) AS date, isodow(timezone('UTC', measurement_tstamp)) AS wd,
                  hour(timezone('UTC', measurement_tstamp)) AS h, congestion AS c
           FROM traffic WHERE congestion IS NOT NULL),
u AS (SELECT xd_id, wd, h, quantile_disc(c, 0.5) AS usual FROM r GROUP BY xd_id, wd, h),
l AS (SELECT xd_id, date, CAST(round(round(quantile_disc(c - usual, 0.5), 6) * 1000000) AS BIGINT) AS level
      FROM r JOIN u USING (xd_id, wd, h) GROUP BY xd_id, date),
n AS (SELECT *, row_number() OVER (PARTITION BY xd_id ORDER BY date) AS k, count(*) OVER (PARTITION BY xd_id) AS n_days FROM l),
cuts AS (SELECT xd_id, date AS shift_date, k - 1 AS cut, n_days FROM n WHERE k - 1 >= 7 AND n_days - k + 1 >= 7),
sides AS (SELECT c.xd_id, c.shift_date, c.cut, c.n_days, n.k <= c.cut AS before, n.level FROM cuts c JOIN n USING (xd_id)),
m AS (SELECT xd_id, cut, before, quantile_disc(level, 0.5) AS m FROM sides GROUP BY xd_id, cut, before),
e AS (SELECT s.xd_id, s.shift_date, s.cut, s.n_days, sum(abs(s.level - m.m)) AS split, max(m.m) FILTER (s.before) AS lb, max(m.m) FILTER (NOT s.before) AS la
      FROM sides s JOIN m ON m.xd_id = s.xd_id AND m.cut = s.cut AND m.before = s.before GROUP BY s.xd_id, s.shift_date, s.cut, s.n_days),
w AS (SELECT xd_id, sum(abs(level - m)) AS whole FROM n JOIN (SELECT xd_id, quantile_disc(level, 0.5) AS m FROM n GROUP BY xd_id) USING (xd_id) GROUP BY xd_id),
b AS (SELECT * FROM e QUALIFY split <= min(split) OVER (PARTITION BY xd_id) + 1),
f AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY xd_id ORDER BY cut) = 1)
SELECT xd_id, n_days, shift_date, lb / 1000000 AS level_before, la / 1000000 AS level_after,
       CAST(whole AS DOUBLE) / 1000000 AS error_whole, CAST(split AS DOUBLE) / 1000000 AS error_split
FROM f JOIN w USING (xd_id) WHERE whole - split > 1
