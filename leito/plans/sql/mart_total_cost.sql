-- Exact total cost per (year, state, diagnosis code, chapter description).
WITH e AS (
  SELECT a.year, a.state, a.DIAG_PRINC AS diag_princ, c.description,
         CAST(trim(a.VAL_TOT) AS DECIMAL(18, 2)) AS val_tot
  FROM admission_records a
  LEFT JOIN cid10_chapters c
    ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end)
SELECT year, state, diag_princ, description, CAST(sum(val_tot) AS DOUBLE) AS sum_totalval
FROM e GROUP BY year, state, diag_princ, description
