-- Staged admissions with the chapter whose inclusive range holds the code prefix.
WITH stg AS (
  SELECT year, state, DIAG_PRINC AS diag_princ,
         CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm,
         CAST(trim(VAL_TOT) AS DOUBLE) AS val_tot,
         CAST(trim(MORTE) AS BIGINT) AS morte,
         CAST(trim(IDADE) AS BIGINT) AS idade,
         SEXO AS sexo, MUNIC_RES AS munic_res
  FROM admission_records)
SELECT s.*, c.chapter, c.description
FROM stg s
LEFT JOIN cid10_chapters c
  ON substring(s.diag_princ, 1, 3) BETWEEN c.range_start AND c.range_end
