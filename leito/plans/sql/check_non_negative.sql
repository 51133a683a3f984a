-- Enriched rows whose cost per day is below zero.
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
    ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end)
SELECT year, state, diag_princ, dias_perm, val_tot, morte, idade, sexo, munic_res, cost_per_day, length_category, description FROM e WHERE cost_per_day < 0
