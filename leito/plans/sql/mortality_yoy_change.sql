-- Change of the rounded mortality rate against the same state, code and chapter a year earlier.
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
  FROM g)
SELECT m.year, m.state, m.diag_princ, m.description, m.avg_morte, p.avg_morte AS prev_avg_morte,
       m.avg_morte - p.avg_morte AS change, m.count_cases, p.count_cases AS prev_count_cases
FROM m JOIN m p
  ON p.year = m.year - 1 AND p.state IS NOT DISTINCT FROM m.state
 AND p.diag_princ IS NOT DISTINCT FROM m.diag_princ AND p.description IS NOT DISTINCT FROM m.description
