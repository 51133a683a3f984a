-- The ten municipalities of residence with most admissions per (year, state).
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE,
    CAST(trim(IDADE) AS BIGINT) AS IDADE)
  FROM admission_records),
g AS (SELECT year, upper(state) AS state, MUNIC_RES AS munic_res, count(*) AS cases,
             count(*) FILTER (WHERE MORTE = 1) AS deaths
      FROM t WHERE MUNIC_RES IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, state ORDER BY cases DESC, munic_res ASC) AS INTEGER) AS rank FROM g)
SELECT year, state, rank, munic_res, cases, deaths FROM r WHERE rank <= 10
