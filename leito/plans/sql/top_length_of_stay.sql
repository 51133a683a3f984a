-- Ten mart groups with the longest average stay.
WITH e AS (
  SELECT a.year, a.state, a.DIAG_PRINC AS diag_princ, c.description,
         CAST(trim(a.DIAS_PERM) AS BIGINT) AS dias_perm
  FROM admission_records a
  LEFT JOIN cid10_chapters c
    ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end),
m AS (SELECT year, state, diag_princ, description, avg(dias_perm) AS avg_days
      FROM e GROUP BY year, state, diag_princ, description),
r AS (SELECT CAST(row_number() OVER (ORDER BY CASE WHEN isnan(avg_days) THEN NULL ELSE avg_days END DESC NULLS LAST,
        year ASC NULLS LAST, state ASC NULLS LAST, diag_princ ASC NULLS LAST, description ASC NULLS LAST) AS INTEGER) AS rank, *
      FROM m)
SELECT rank, year, state, diag_princ, description, avg_days FROM r WHERE rank <= 10
