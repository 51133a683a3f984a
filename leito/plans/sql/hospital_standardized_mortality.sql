-- Deaths per hospital against the sum of its patients' risks by year, age band, sex and chapter.
WITH r AS (
  SELECT a.year, upper(a.state) AS state, a.CNES AS cnes, CAST(trim(a.MORTE) AS BIGINT) AS morte,
         10 * floor(CAST(trim(a.IDADE) AS BIGINT) / 10) AS age_band, a.SEXO AS sexo, c.description
  FROM admission_records a LEFT JOIN cid10_chapters c
  ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end
  WHERE a.CNES IS NOT NULL AND CAST(trim(a.MORTE) AS BIGINT) IN (0, 1)),
e AS (SELECT *, avg(morte) OVER (PARTITION BY year, age_band, sexo, description) AS risk FROM r),
h AS (SELECT year, state, cnes, count(*) AS cases, CAST(sum(morte) AS BIGINT) AS deaths, sum(risk) AS expected_deaths
      FROM e GROUP BY year, state, cnes)
SELECT *, CASE WHEN expected_deaths > 0 THEN deaths / expected_deaths END AS smr FROM h
