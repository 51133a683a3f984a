-- Cost over days rounded half away from zero to cents; null for a zero stay or a null input.
WITH stg AS (
  SELECT year, state, DIAG_PRINC AS diag_princ,
         CAST(trim(VAL_TOT) AS DOUBLE) AS val_tot,
         CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm
  FROM admission_records)
SELECT year, state, diag_princ, val_tot, dias_perm,
       CASE WHEN dias_perm <> 0 THEN
         sign(val_tot / dias_perm) * floor(abs(val_tot / dias_perm) * 100 + 0.5) / 100
       END AS cost_per_day
FROM stg
