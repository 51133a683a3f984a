-- Headline measures and intensive-care admissions per (year, state, hospital).
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE,
    CAST(trim(IDADE) AS BIGINT) AS IDADE)
  FROM admission_records)
SELECT year, upper(state) AS state, CNES AS cnes, count(*) AS cases, count(*) FILTER (WHERE MORTE = 1) AS deaths, 100 * avg(MORTE) AS mortality_pct,
       avg(DIAS_PERM) AS avg_days, CAST(sum(VAL_TOT) AS DOUBLE) AS total_cost,
       count(*) FILTER (WHERE regexp_full_match(trim(UTI_MES_TO), '[+-]?[0-9]+')
                        AND CAST(trim(UTI_MES_TO) AS BIGINT) > 0) AS icu_cases
FROM t GROUP BY ALL
