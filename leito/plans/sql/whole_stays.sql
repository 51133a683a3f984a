-- The records of each authorization number joined into one stay, exact repeats counted once.
WITH d AS (SELECT DISTINCT * FROM admission_records WHERE N_AIH IS NOT NULL)
SELECT N_AIH AS n_aih, count(*) AS records, count(*) FILTER (WHERE IDENT = '5') AS continuations,
       CAST(min(CASE WHEN regexp_full_match(trim(DT_INTER), '[0-9]{8}') THEN try_strptime(trim(DT_INTER), '%Y%m%d') END) AS DATE) AS admitted,
       CAST(max(CASE WHEN regexp_full_match(trim(DT_SAIDA), '[0-9]{8}') THEN try_strptime(trim(DT_SAIDA), '%Y%m%d') END) AS DATE) AS discharged,
       sum(CAST(trim(DIAS_PERM) AS BIGINT)) AS days,
       CAST(sum(CAST(trim(VAL_TOT) AS DECIMAL(18, 2))) AS DOUBLE) AS total_cost,
       coalesce(bool_or(CAST(trim(MORTE) AS BIGINT) = 1), false) AS died
FROM d GROUP BY N_AIH
