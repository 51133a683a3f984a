-- Hospitals, cases, deaths, mortality and mean stay per (year, band of yearly hospital admissions).
WITH t AS (
  SELECT year, CNES, CAST(trim(DIAS_PERM) AS BIGINT) AS d, CAST(trim(MORTE) AS BIGINT) AS m
  FROM admission_records),
h AS (
  SELECT year, CNES, count(*) AS cases, count(*) FILTER (WHERE m = 1) AS deaths,
         sum(d) AS ds, count(d) AS dn, sum(m) AS ms, count(m) AS mn
  FROM t GROUP BY year, CNES),
b AS (
  SELECT *,
         CASE WHEN CNES IS NULL THEN NULL WHEN cases >= 2000 THEN 2000 WHEN cases >= 500 THEN 500
              WHEN cases >= 100 THEN 100 ELSE 0 END AS band_min_cases,
         CASE WHEN CNES IS NULL THEN NULL WHEN cases >= 2000 THEN NULL WHEN cases >= 500 THEN 1999
              WHEN cases >= 100 THEN 499 ELSE 99 END AS band_max_cases
  FROM h)
SELECT year, band_min_cases, band_max_cases, count(CNES) AS hospitals,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths,
       CASE WHEN sum(mn) > 0 THEN 100.0 * CAST(sum(ms) AS DOUBLE) / CAST(sum(mn) AS DOUBLE) END AS mortality_pct,
       CASE WHEN sum(dn) > 0 THEN CAST(sum(ds) AS DOUBLE) / CAST(sum(dn) AS DOUBLE) END AS avg_days
FROM b GROUP BY year, band_min_cases, band_max_cases
