-- Unrounded mean stay per (year, state, diagnosis code, chapter description).
WITH e AS (
  SELECT a.year, a.state, a.DIAG_PRINC AS diag_princ, c.description,
         CAST(trim(a.DIAS_PERM) AS BIGINT) AS dias_perm
  FROM admission_records a
  LEFT JOIN cid10_chapters c
    ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end)
SELECT year, state, diag_princ, description, avg(dias_perm) AS avg_days
FROM e GROUP BY year, state, diag_princ, description
