-- Per landed file: records whose three costs parse, and those whose parts do not add up.
WITH p AS (
  SELECT source_key,
         CASE WHEN regexp_full_match(trim(VAL_SH), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(VAL_SH) AS DECIMAL(30, 10)) END AS sh,
         CASE WHEN regexp_full_match(trim(VAL_SP), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(VAL_SP) AS DECIMAL(30, 10)) END AS sp,
         CASE WHEN regexp_full_match(trim(VAL_TOT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(VAL_TOT) AS DECIMAL(30, 10)) END AS tot
  FROM admission_records)
SELECT source_key,
       count(*) FILTER (WHERE sh IS NOT NULL AND sp IS NOT NULL AND tot IS NOT NULL) AS checked,
       count(*) FILTER (WHERE sh IS NOT NULL AND sp IS NOT NULL AND tot IS NOT NULL AND sh + sp <> tot) AS mismatches
FROM p GROUP BY source_key
