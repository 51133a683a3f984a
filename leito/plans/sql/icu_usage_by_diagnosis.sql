-- Intensive-care use per principal diagnosis.
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE,
    CAST(trim(IDADE) AS BIGINT) AS IDADE)
  FROM admission_records),
i AS (SELECT DIAG_PRINC AS diag_princ,
             CASE WHEN regexp_full_match(trim(UTI_MES_TO), '[+-]?[0-9]+') THEN CAST(trim(UTI_MES_TO) AS BIGINT) END AS icu_days
      FROM t),
g AS (SELECT diag_princ, count(*) AS cases, count(*) FILTER (WHERE icu_days > 0) AS icu_cases,
             avg(icu_days) FILTER (WHERE icu_days > 0) AS avg_icu_days
      FROM i GROUP BY ALL)
SELECT diag_princ, cases, icu_cases, icu_cases / cases AS icu_share, avg_icu_days FROM g
