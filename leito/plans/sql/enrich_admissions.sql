-- Enriched admissions: staging plus cost per day, stay category and chapter description.
WITH stg AS (
  SELECT year, state, DIAG_PRINC AS diag_princ,
         CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm,
         CAST(trim(VAL_TOT) AS DOUBLE) AS val_tot,
         CAST(trim(MORTE) AS BIGINT) AS morte,
         CAST(trim(IDADE) AS BIGINT) AS idade,
         SEXO AS sexo, MUNIC_RES AS munic_res
  FROM admission_records)
SELECT s.*,
       CASE WHEN s.dias_perm <> 0 THEN
         sign(s.val_tot / s.dias_perm) * floor(abs(s.val_tot / s.dias_perm) * 100 + 0.5) / 100
       END AS cost_per_day,
       CASE WHEN s.dias_perm < 3 THEN 'short'
            WHEN s.dias_perm BETWEEN 3 AND 10 THEN 'medium'
            ELSE 'long' END AS length_category,
       c.description
FROM stg s
LEFT JOIN cid10_chapters c
  ON substring(s.diag_princ, 1, 3) BETWEEN c.range_start AND c.range_end
