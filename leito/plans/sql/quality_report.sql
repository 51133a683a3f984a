-- The fourteen data-quality checks: violating rows per check and whether it passed.
WITH e AS (
  SELECT a.year, a.state, a.DIAG_PRINC AS diag_princ,
         CAST(trim(a.DIAS_PERM) AS BIGINT) AS dias_perm,
         CAST(trim(a.VAL_TOT) AS DOUBLE) AS val_tot,
         CAST(trim(a.MORTE) AS BIGINT) AS morte,
         CAST(trim(a.IDADE) AS BIGINT) AS idade,
         a.SEXO AS sexo, a.MUNIC_RES AS munic_res,
         CASE WHEN CAST(trim(a.DIAS_PERM) AS BIGINT) <> 0 THEN
           sign(CAST(trim(a.VAL_TOT) AS DOUBLE) / CAST(trim(a.DIAS_PERM) AS BIGINT))
           * floor(abs(CAST(trim(a.VAL_TOT) AS DOUBLE) / CAST(trim(a.DIAS_PERM) AS BIGINT)) * 100 + 0.5) / 100
         END AS cost_per_day,
         CASE WHEN CAST(trim(a.DIAS_PERM) AS BIGINT) < 3 THEN 'short'
              WHEN CAST(trim(a.DIAS_PERM) AS BIGINT) BETWEEN 3 AND 10 THEN 'medium'
              ELSE 'long' END AS length_category,
         c.description,
         CAST(trim(a.VAL_TOT) AS DECIMAL(18, 2)) AS val_dec
  FROM admission_records a
  LEFT JOIN cid10_chapters c
    ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end),
m AS (SELECT year, state, diag_princ, description, count(*) AS count_cases,
             CAST(sum(val_dec) AS DOUBLE) AS sum_totalval
      FROM e GROUP BY year, state, diag_princ, description),
f AS (
  SELECT 1 AS k, 'stg_sih_rd' AS relation, 'diag_princ' AS column_name, 'not_null' AS check_name,
         (SELECT count(*) FROM e WHERE diag_princ IS NULL) AS failures
  UNION ALL SELECT 2, 'stg_sih_rd', 'morte', 'not_null', (SELECT count(*) FROM e WHERE morte IS NULL)
  UNION ALL SELECT 3, 'stg_sih_rd', 'morte', 'accepted_values', (SELECT count(*) FROM e WHERE morte NOT IN (0, 1))
  UNION ALL SELECT 4, 'int_internacoes', 'description', 'not_null', (SELECT count(*) FROM e WHERE description IS NULL)
  UNION ALL SELECT 5, 'int_internacoes', 'length_category', 'accepted_values',
         (SELECT count(*) FROM e WHERE length_category NOT IN ('short', 'medium', 'long'))
  UNION ALL SELECT 6, 'int_internacoes', 'cost_per_day', 'positive_values', (SELECT count(*) FROM e WHERE cost_per_day < 0)
  UNION ALL SELECT 7, 'mart_avg_length_of_stay', 'diag_princ', 'not_null', (SELECT count(*) FROM m WHERE diag_princ IS NULL)
  UNION ALL SELECT 8, 'mart_avg_length_of_stay', 'description', 'not_null', (SELECT count(*) FROM m WHERE description IS NULL)
  UNION ALL SELECT 9, 'mart_mortality_rate', 'diag_princ', 'not_null', (SELECT count(*) FROM m WHERE diag_princ IS NULL)
  UNION ALL SELECT 10, 'mart_mortality_rate', 'description', 'not_null', (SELECT count(*) FROM m WHERE description IS NULL)
  UNION ALL SELECT 11, 'mart_mortality_rate', 'count_cases', 'strictly_positive', (SELECT count(*) FROM m WHERE count_cases <= 0)
  UNION ALL SELECT 12, 'mart_total_cost', 'diag_princ', 'not_null', (SELECT count(*) FROM m WHERE diag_princ IS NULL)
  UNION ALL SELECT 13, 'mart_total_cost', 'description', 'not_null', (SELECT count(*) FROM m WHERE description IS NULL)
  UNION ALL SELECT 14, 'mart_total_cost', 'sum_totalval', 'positive_values', (SELECT count(*) FROM m WHERE sum_totalval < 0))
SELECT relation, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM f ORDER BY k
