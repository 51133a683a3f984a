-- The mortality ranking for thresholds 10, 100 and 1000 (one list per threshold).
WITH e AS (
  SELECT a.year, a.state, a.DIAG_PRINC AS diag_princ, c.description,
         CAST(trim(a.MORTE) AS BIGINT) AS morte
  FROM admission_records a
  LEFT JOIN cid10_chapters c
    ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end),
g AS (
  SELECT year, state, diag_princ, description, 100 * avg(morte) AS pct, count(*) AS count_cases
  FROM e GROUP BY year, state, diag_princ, description),
m AS (
  SELECT year, state, diag_princ, description,
         sign(pct) * floor(abs(pct) * 100 + 0.5) / 100 AS avg_morte, count_cases
  FROM g),
t AS (SELECT * FROM (VALUES (10), (100), (1000)) v(min_cases)),
r AS (SELECT CAST(t.min_cases AS INTEGER) AS min_cases, CAST(row_number() OVER (PARTITION BY t.min_cases ORDER BY CASE WHEN isnan(avg_morte) THEN NULL ELSE avg_morte END DESC NULLS LAST,
  year ASC NULLS LAST, state ASC NULLS LAST, diag_princ ASC NULLS LAST, description ASC NULLS LAST) AS INTEGER) AS rank, m.* FROM m JOIN t ON m.count_cases >= t.min_cases)
SELECT min_cases, rank, year, state, diag_princ, description, avg_morte, count_cases FROM r WHERE rank <= 10
