-- Per landed file: records with valid dates and stay, and those whose stay disagrees with the dates.
WITH p AS (
  SELECT source_key,
         CASE WHEN regexp_full_match(trim(DT_INTER), '[0-9]{8}') THEN try_strptime(trim(DT_INTER), '%Y%m%d')::DATE END AS d_in,
         CASE WHEN regexp_full_match(trim(DT_SAIDA), '[0-9]{8}') THEN try_strptime(trim(DT_SAIDA), '%Y%m%d')::DATE END AS d_out,
         CASE WHEN regexp_full_match(trim(DIAS_PERM), '[+-]?[0-9]+') THEN CAST(trim(DIAS_PERM) AS BIGINT) END AS days
  FROM admission_records)
SELECT source_key,
       count(*) FILTER (WHERE d_in IS NOT NULL AND d_out IS NOT NULL AND days IS NOT NULL) AS checked,
       count(*) FILTER (WHERE d_in IS NOT NULL AND d_out IS NOT NULL AND days IS NOT NULL
                        AND (days <> date_diff('day', d_in, d_out) OR d_out < d_in)) AS mismatches
FROM p GROUP BY source_key
