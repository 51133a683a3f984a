-- Cases, mean stay, total cost and cost per patient-day per (year, upper-cased state, complexity level).
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE)
  FROM admission_records)
SELECT year, upper(state) AS state, COMPLEX AS complex, count(*) AS cases,
       count(*) FILTER (WHERE MORTE = 1) AS deaths, 100 * avg(MORTE) AS mortality_pct,
       avg(DIAS_PERM) AS avg_days, CAST(sum(VAL_TOT) AS DOUBLE) AS total_cost,
       CAST(sum(VAL_TOT) FILTER (WHERE DIAS_PERM > 0) AS DOUBLE)
         / sum(DIAS_PERM) FILTER (WHERE DIAS_PERM > 0 AND VAL_TOT IS NOT NULL) AS cost_per_patient_day
FROM t GROUP BY ALL
