-- Mortality-mart groups with at least 100 cases.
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
SELECT * FROM m WHERE count_cases >= 100
