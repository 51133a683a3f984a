-- One row per staged row and null checked column (diagnosis code, death flag).
WITH s AS (
  SELECT year, state, DIAG_PRINC AS diag_princ,
         CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm,
         CAST(trim(VAL_TOT) AS DOUBLE) AS val_tot,
         CAST(trim(MORTE) AS BIGINT) AS morte,
         CAST(trim(IDADE) AS BIGINT) AS idade,
         SEXO AS sexo, MUNIC_RES AS munic_res
  FROM admission_records)
SELECT 'diag_princ' AS column_name, * FROM s WHERE diag_princ IS NULL
UNION ALL
SELECT 'morte' AS column_name, * FROM s WHERE morte IS NULL
