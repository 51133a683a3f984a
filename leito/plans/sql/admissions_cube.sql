-- Subtotals by every combination of year, state, diagnosis chapter and sex.
WITH e AS (
  SELECT a.year, upper(a.state) AS state, c.description, a.SEXO AS sexo, CAST(trim(a.MORTE) AS BIGINT) AS morte,
         CAST(trim(a.DIAS_PERM) AS BIGINT) AS days, CAST(trim(a.VAL_TOT) AS DECIMAL(18, 2)) AS cost
  FROM admission_records a LEFT JOIN cid10_chapters c
  ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
                 CASE WHEN grouping(description) = 0 THEN 'description' END, CASE WHEN grouping(sexo) = 0 THEN 'sexo' END) AS split_by,
       year, state, description, sexo, count(*) AS cases, count(*) FILTER (WHERE morte = 1) AS deaths,
       100 * avg(morte) AS mortality_pct, avg(days) AS avg_days, CAST(sum(cost) AS DOUBLE) AS total_cost
FROM e GROUP BY CUBE (year, state, description, sexo)
