-- Per chapter, how often the recorded cause of death equals the principal diagnosis.
WITH t AS (
  SELECT * REPLACE (
    CAST(trim(DIAS_PERM) AS BIGINT) AS DIAS_PERM,
    CAST(trim(VAL_TOT) AS DECIMAL(18, 2)) AS VAL_TOT,
    CAST(trim(MORTE) AS BIGINT) AS MORTE,
    CAST(trim(IDADE) AS BIGINT) AS IDADE)
  FROM admission_records),
d AS (SELECT t.*, ch.chapter FROM t LEFT JOIN cid10_chapters ch
      ON substring(t.DIAG_PRINC, 1, 3) BETWEEN ch.range_start AND ch.range_end
      WHERE t.MORTE = 1),
g AS (SELECT chapter, count(*) AS deaths,
             count(*) FILTER (WHERE CID_MORTE IS NOT NULL AND CID_MORTE <> '0000') AS with_cause,
             count(*) FILTER (WHERE CID_MORTE IS NOT NULL AND CID_MORTE <> '0000'
                              AND upper(trim(CID_MORTE)) = upper(trim(DIAG_PRINC))) AS agree
      FROM d GROUP BY ALL)
SELECT chapter, deaths, with_cause, agree, CASE WHEN with_cause > 0 THEN agree / with_cause END AS agree_share FROM g
