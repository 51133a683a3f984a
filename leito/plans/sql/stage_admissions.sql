-- Staged admissions: nine typed columns per landed record, no row dropped.
SELECT year, state, DIAG_PRINC AS diag_princ,
       CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm,
       CAST(trim(VAL_TOT) AS DOUBLE) AS val_tot,
       CAST(trim(MORTE) AS BIGINT) AS morte,
       CAST(trim(IDADE) AS BIGINT) AS idade,
       SEXO AS sexo, MUNIC_RES AS munic_res
FROM admission_records
