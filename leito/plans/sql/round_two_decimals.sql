-- Cost over days for non-zero stays, unrounded and rounded half away from zero to two places.
WITH stg AS (
  SELECT CAST(trim(VAL_TOT) AS DOUBLE) AS val_tot,
         CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm
  FROM admission_records)
SELECT val_tot, dias_perm, val_tot / dias_perm AS ratio,
       sign(val_tot / dias_perm) * floor(abs(val_tot / dias_perm) * 100 + 0.5) / 100 AS rounded
FROM stg
WHERE dias_perm <> 0
