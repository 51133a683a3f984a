-- Admissions and deaths per (year, ten-year age band, sex code).
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE,
    CAST(trim(IDADE) AS BIGINT) AS IDADE)
  FROM admission_records)
SELECT year, CAST(10 * floor(IDADE / 10) AS BIGINT) AS age_band, SEXO AS sexo,
       count(*) AS cases, count(*) FILTER (WHERE MORTE = 1) AS deaths
FROM t GROUP BY ALL
