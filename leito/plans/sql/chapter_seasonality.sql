-- Cases, deaths and mortality per (year, diagnosis chapter, discharge calendar month),
-- with each month's share of its chapter's cases in that year.
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE)
  FROM admission_records),
c AS (SELECT t.*, ch.chapter, ch.description,
             CASE WHEN regexp_full_match(trim(DT_SAIDA), '[0-9]{8}')
                   AND TRY_CAST(substring(trim(DT_SAIDA), 5, 2) AS INTEGER) BETWEEN 1 AND 12
                  THEN CAST(substring(trim(DT_SAIDA), 5, 2) AS INTEGER) END AS month
      FROM t LEFT JOIN cid10_chapters ch
      ON substring(t.DIAG_PRINC, 1, 3) BETWEEN ch.range_start AND ch.range_end),
g AS (SELECT year, chapter, description, month, count(*) AS cases,
             count(*) FILTER (WHERE MORTE = 1) AS deaths, 100 * avg(MORTE) AS mortality_pct
      FROM c GROUP BY year, chapter, description, month)
SELECT *, cases / sum(cases) OVER (PARTITION BY year, chapter) AS share_of_chapter_year FROM g
