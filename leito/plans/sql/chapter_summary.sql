-- Headline measures per (year, diagnosis chapter); codes in no range form the null chapter.
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE,
    CAST(trim(IDADE) AS BIGINT) AS IDADE)
  FROM admission_records),
c AS (SELECT t.*, ch.chapter, ch.description FROM t LEFT JOIN cid10_chapters ch
      ON substring(t.DIAG_PRINC, 1, 3) BETWEEN ch.range_start AND ch.range_end)
SELECT year, chapter, description, count(*) AS cases, count(*) FILTER (WHERE MORTE = 1) AS deaths, 100 * avg(MORTE) AS mortality_pct,
       avg(DIAS_PERM) AS avg_days, CAST(sum(VAL_TOT) AS DOUBLE) AS total_cost
FROM c GROUP BY year, chapter, description
