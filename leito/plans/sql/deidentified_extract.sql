-- Records whose year, sex, age band and place are shared by five or more of them.
WITH d AS (SELECT DISTINCT * FROM admission_records),
r AS (SELECT year, SEXO AS sexo, CAST(10 * floor(CAST(trim(IDADE) AS BIGINT) / 10) AS BIGINT) AS age_band, MUNIC_RES AS munic,
             DIAG_PRINC AS diag_princ, CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm, CAST(trim(MORTE) AS BIGINT) AS morte FROM d),
a AS (SELECT *, count(*) OVER (PARTITION BY year, sexo, age_band, munic) AS n FROM r),
b AS (SELECT * EXCLUDE n, left(munic, 2) AS part, count(*) OVER (PARTITION BY year, sexo, age_band, left(munic, 2)) AS n FROM a WHERE n < 5),
c AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY year, sexo, age_band) AS n FROM b WHERE n < 5)
SELECT year, sexo, age_band, munic AS place, diag_princ, dias_perm, morte FROM a WHERE n >= 5
UNION ALL SELECT year, sexo, age_band, part, diag_princ, dias_perm, morte FROM b WHERE n >= 5
UNION ALL SELECT year, sexo, age_band, NULL, diag_princ, dias_perm, morte FROM c WHERE n >= 5
