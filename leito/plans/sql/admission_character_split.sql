-- Cases, deaths and mortality per (year, state, admission character).
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE,
    CAST(trim(IDADE) AS BIGINT) AS IDADE)
  FROM admission_records)
SELECT year, upper(state) AS state, CAR_INT AS car_int, count(*) AS cases,
       count(*) FILTER (WHERE MORTE = 1) AS deaths, 100 * avg(MORTE) AS mortality_pct
FROM t GROUP BY ALL
