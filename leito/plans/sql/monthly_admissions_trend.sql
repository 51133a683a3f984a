-- Discharges, deaths and cost per (upper-cased state, discharge month YYYYMM).
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE,
    CAST(trim(IDADE) AS BIGINT) AS IDADE)
  FROM admission_records)
SELECT upper(state) AS state,
       CASE WHEN regexp_full_match(trim(DT_SAIDA), '[0-9]{8}') THEN substring(trim(DT_SAIDA), 1, 6) END AS month,
       count(*) AS cases, count(*) FILTER (WHERE MORTE = 1) AS deaths, CAST(sum(VAL_TOT) AS DOUBLE) AS total_cost
FROM t GROUP BY ALL
