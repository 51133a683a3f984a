-- Enriched rows whose cost per day exceeds the nearest-rank 99th percentile of their chapter.
WITH e AS (
  SELECT a.year, a.state, a.DIAG_PRINC AS diag_princ,
         CAST(trim(a.DIAS_PERM) AS BIGINT) AS dias_perm,
         CAST(trim(a.VAL_TOT) AS DOUBLE) AS val_tot,
         CAST(trim(a.MORTE) AS BIGINT) AS morte,
         CAST(trim(a.IDADE) AS BIGINT) AS idade,
         a.SEXO AS sexo, a.MUNIC_RES AS munic_res,
         CASE WHEN CAST(trim(a.DIAS_PERM) AS BIGINT) <> 0 THEN
           sign(CAST(trim(a.VAL_TOT) AS DOUBLE) / CAST(trim(a.DIAS_PERM) AS BIGINT))
           * floor(abs(CAST(trim(a.VAL_TOT) AS DOUBLE) / CAST(trim(a.DIAS_PERM) AS BIGINT)) * 100 + 0.5) / 100
         END AS cost_per_day,
         CASE WHEN CAST(trim(a.DIAS_PERM) AS BIGINT) < 3 THEN 'short'
              WHEN CAST(trim(a.DIAS_PERM) AS BIGINT) BETWEEN 3 AND 10 THEN 'medium'
              ELSE 'long' END AS length_category,
         c.description,
         CAST(trim(a.VAL_TOT) AS DECIMAL(18, 2)) AS val_dec
  FROM admission_records a
  LEFT JOIN cid10_chapters c
    ON substring(a.DIAG_PRINC, 1, 3) BETWEEN c.range_start AND c.range_end),
v AS (SELECT description, cost_per_day,
             row_number() OVER (PARTITION BY description ORDER BY cost_per_day) AS pos,
             count(cost_per_day) OVER (PARTITION BY description) AS n
      FROM e WHERE cost_per_day IS NOT NULL),
p AS (SELECT description, max(cost_per_day) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99
      FROM v GROUP BY description)
SELECT e.year, e.state, e.diag_princ, e.dias_perm, e.val_tot, e.morte, e.idade, e.sexo, e.munic_res,
       e.cost_per_day, e.length_category, e.description, p.p99
FROM e JOIN p ON e.description IS NOT DISTINCT FROM p.description
WHERE e.cost_per_day > p.p99
