-- The three marts side by side, one row per group.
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
         CAST(sum(val_tot) AS DOUBLE) AS sum_totalval,
         100 * avg(morte) AS pct, count(*) AS count_cases
  FROM e GROUP BY year, state, diag_princ, description)
SELECT year, state, diag_princ, description, avg_days, sum_totalval,
       sign(pct) * floor(abs(pct) * 100 + 0.5) / 100 AS avg_morte, count_cases
FROM g
