-- The dashboard's three top-ten lists: average stay, total cost, mortality (100 cases or more).
WITH e AS (
  SELECT a.year, a.state, a.DIAG_PRINC AS diag_princ, c.description,
         CAST(trim(a.DIAS_PERM) AS BIGINT) AS dias_perm,
         CAST(trim(a.VAL_TOT) AS DECIMAL(18, 2)) AS val_tot,
         CAST(trim(a.MORTE) AS BIGINT) AS morte
  FROM admission_records a
  LEFT JOIN cid10_chapters c
    ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end),
g AS (
  SELECT year, state, diag_princ, description, avg(dias_perm) AS avg_days,
         CAST(sum(val_tot) AS DOUBLE) AS sum_totalval, 100 * avg(morte) AS pct, count(*) AS count_cases
  FROM e GROUP BY year, state, diag_princ, description),
v AS (
  SELECT 'avg_length_of_stay' AS chart, year, state, diag_princ, description, avg_days AS value,
         CAST(NULL AS BIGINT) AS count_cases FROM g
  UNION ALL
  SELECT 'total_cost', year, state, diag_princ, description, sum_totalval, CAST(NULL AS BIGINT) FROM g
  UNION ALL
  SELECT 'mortality_rate', year, state, diag_princ, description,
         sign(pct) * floor(abs(pct) * 100 + 0.5) / 100, count_cases FROM g WHERE count_cases >= 100),
r AS (
  SELECT chart, CAST(row_number() OVER (PARTITION BY chart ORDER BY
           CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST,
           year ASC NULLS LAST, state ASC NULLS LAST, diag_princ ASC NULLS LAST,
           description ASC NULLS LAST) AS INTEGER) AS rank,
         year, state, diag_princ, description, value, count_cases
  FROM v)
SELECT * FROM r WHERE rank <= 10
