-- The four measures of every landed record as numbers, surrounding spaces removed.
SELECT source_key,
       CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm,
       CAST(trim(VAL_TOT) AS DOUBLE) AS val_tot,
       CAST(trim(MORTE) AS BIGINT) AS morte,
       CAST(trim(IDADE) AS BIGINT) AS idade
FROM admission_records
