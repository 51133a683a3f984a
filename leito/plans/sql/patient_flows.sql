-- Cases, deaths and cost per year, home municipality and hospital municipality.
WITH g AS (
  SELECT year, trim(MUNIC_RES) AS munic_res, trim(MUNIC_MOV) AS munic_mov, count(*) AS cases,
         count(*) FILTER (WHERE CAST(trim(MORTE) AS BIGINT) = 1) AS deaths,
         CAST(sum(CAST(trim(VAL_TOT) AS DECIMAL(18, 2))) AS DOUBLE) AS total_cost
  FROM admission_records WHERE MUNIC_RES IS NOT NULL AND MUNIC_MOV IS NOT NULL GROUP BY ALL)
SELECT *, cases / sum(cases) OVER (PARTITION BY year, munic_res) AS share FROM g
