-- Every occupied bed of every day, counted one by one.
WITH s AS (
  SELECT CNES AS cnes,
         CASE WHEN regexp_full_match(trim(DT_INTER), '[0-9]{8}') THEN CAST(try_strptime(trim(DT_INTER), '%Y%m%d') AS DATE) END AS first,
         CASE WHEN regexp_full_match(trim(DT_SAIDA), '[0-9]{8}') THEN CAST(try_strptime(trim(DT_SAIDA), '%Y%m%d') AS DATE) END AS until
  FROM admission_records WHERE CNES IS NOT NULL),
d AS (SELECT cnes, CAST(unnest(generate_series(first, until - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM s WHERE until > first),
b AS (SELECT cnes, day, count(*) AS beds FROM d GROUP BY ALL)
SELECT cnes, strftime(day, '%Y%m') AS month, CAST(sum(beds) AS BIGINT) AS patient_days, max(beds) AS peak_patients,
       arg_min(day, (-beds, day)) AS peak_day
FROM b GROUP BY cnes, month
