-- Running evidence per hospital and month that patients die more often than their risks explain.
WITH r AS (
  SELECT a.year, a.CNES AS cnes, CAST(trim(a.MORTE) AS BIGINT) AS morte, 10 * floor(CAST(trim(a.IDADE) AS BIGINT) / 10) AS age_band,
         a.SEXO AS sexo, c.description, strftime(try_strptime(trim(a.DT_SAIDA), '%Y%m%d'), '%Y%m') AS month
  FROM admission_records a LEFT JOIN cid10_chapters c
  ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end
  WHERE a.CNES IS NOT NULL AND CAST(trim(a.MORTE) AS BIGINT) IN (0, 1)),
p AS (SELECT *, avg(morte) OVER (PARTITION BY year, age_band, sexo, description) AS risk FROM r),
m AS (SELECT cnes, month, count(*) AS cases, CAST(sum(morte) AS BIGINT) AS deaths, sum(risk) AS expected_deaths,
             sum(morte) * ln(2) - sum(ln(1 + risk)) AS score
      FROM p WHERE month IS NOT NULL GROUP BY cnes, month),
t AS (SELECT *, sum(score) OVER w AS total FROM m WINDOW w AS (PARTITION BY cnes ORDER BY month ROWS UNBOUNDED PRECEDING)),
c AS (SELECT *, total - least(0, min(total) OVER w) AS cusum FROM t WINDOW w AS (PARTITION BY cnes ORDER BY month ROWS UNBOUNDED PRECEDING))
SELECT cnes, month, cases, deaths, expected_deaths, score, cusum, cusum >= 4.5 AS alert FROM c
