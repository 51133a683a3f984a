-- Ten mart groups with the largest total cost.
WITH e AS (
  SELECT a.year, a.state, a.DIAG_PRINC AS diag_princ, c.description,
         CAST(trim(a.VAL_TOT) AS DECIMAL(18, 2)) AS val_tot
  FROM admission_records a
  LEFT JOIN cid10_chapters c
    ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end),
m AS (SELECT year, state, diag_princ, description, CAST(sum(val_tot) AS DOUBLE) AS sum_totalval
      FROM e GROUP BY year, state, diag_princ, description),
r AS (SELECT CAST(row_number() OVER (ORDER BY CASE WHEN isnan(sum_totalval) THEN NULL ELSE sum_totalval END DESC NULLS LAST,
        year ASC NULLS LAST, state ASC NULLS LAST, diag_princ ASC NULLS LAST, description ASC NULLS LAST) AS INTEGER) AS rank, *
      FROM m)
SELECT rank, year, state, diag_princ, description, sum_totalval FROM r WHERE rank <= 10
