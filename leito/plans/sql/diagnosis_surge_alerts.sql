-- Each code's share of a month's discharges against the same calendar month of earlier years.
WITH r AS (
  SELECT substring(upper(trim(DIAG_PRINC)), 1, 3) AS code,
         CASE WHEN regexp_full_match(trim(DT_SAIDA), '[0-9]{8}') THEN try_strptime(trim(DT_SAIDA), '%Y%m%d') END AS day
  FROM admission_records WHERE length(trim(DIAG_PRINC)) >= 3),
g AS (SELECT code, year(day) AS y, month(day) AS m, count(*) AS cases FROM r WHERE day IS NOT NULL GROUP BY ALL),
t AS (SELECT y, m, sum(cases) AS total FROM g GROUP BY ALL),
p AS (SELECT g.code, g.y, g.m, g.cases, g.cases / now.total AS share, coalesce(old.cases, 0) / t.total AS past
      FROM g JOIN t AS now USING (y, m) JOIN t ON t.m = g.m AND t.y < g.y
      LEFT JOIN g AS old ON old.code = g.code AND old.y = t.y AND old.m = t.m),
b AS (SELECT code, printf('%04d%02d', y, m) AS month, cases, share, avg(past) AS expected,
             avg(past) + 1.96 * stddev_samp(past) AS upper_limit
      FROM p GROUP BY code, y, m, cases, share HAVING count(*) >= 2)
SELECT *, cases >= 100 AND share > upper_limit + 1e-9 AS alert FROM b
