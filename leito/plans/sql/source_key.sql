-- year=Y/state=S/<name without lower-case .dbc>.parquet for monthly-form names, null otherwise.
WITH q AS (
  SELECT path, file_name, regexp_full_match(file_name, '(?i)RD[A-Z]{2}[0-9]{4}\.dbc') AS ok,
         TRY_CAST(substring(file_name, 5, 2) AS BIGINT) AS yy
  FROM landing_files)
SELECT path, file_name,
       CASE WHEN ok THEN 'year=' || (yy + CASE WHEN yy <= 68 THEN 2000 ELSE 1900 END)
            || '/state=' || substring(file_name, 3, 2) || '/'
            || replace(file_name, '.dbc', '') || '.parquet' END AS source_key
FROM q
