-- Each death-flag value outside {0, 1} with its row count.
WITH s AS (
  SELECT year, state, DIAG_PRINC AS diag_princ,
         CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm,
         CAST(trim(VAL_TOT) AS DOUBLE) AS val_tot,
         CAST(trim(MORTE) AS BIGINT) AS morte,
         CAST(trim(IDADE) AS BIGINT) AS idade,
         SEXO AS sexo, MUNIC_RES AS munic_res
  FROM admission_records)
SELECT morte, count(*) AS failures FROM s WHERE morte NOT IN (0, 1) GROUP BY morte
