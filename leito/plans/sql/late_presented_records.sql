-- Per landed file: records discharged in a calendar month before the file's month.
WITH p AS (
  SELECT source_key, year,
         TRY_CAST(substring(regexp_extract(source_key, '([^/]*)\.parquet$', 1), 7, 2) AS INTEGER) AS fm,
         CASE WHEN regexp_full_match(trim(DT_SAIDA), '[0-9]{8}') THEN try_strptime(trim(DT_SAIDA), '%Y%m%d')::DATE END AS d_out
  FROM admission_records),
g AS (SELECT source_key, count(*) AS records,
             count(*) FILTER (WHERE fm BETWEEN 1 AND 12 AND d_out IS NOT NULL
                              AND year(d_out) * 12 + month(d_out) < year * 12 + fm) AS late_records
      FROM p GROUP BY source_key)
SELECT source_key, records, late_records, late_records / records AS late_share FROM g
