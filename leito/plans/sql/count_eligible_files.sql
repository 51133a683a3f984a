-- Number of monthly-form files of 2025 or later, landed or not.
WITH q AS (
  SELECT path, file_name, modification_time,
         CASE WHEN ok THEN substring(file_name, 3, 2) END AS state,
         CASE WHEN ok THEN TRY_CAST(substring(file_name, 5, 2) AS BIGINT)
              + CASE WHEN TRY_CAST(substring(file_name, 5, 2) AS BIGINT) <= 68 THEN 2000 ELSE 1900 END END AS year
  FROM (SELECT *, regexp_full_match(file_name, '(?i)RD[A-Z]{2}[0-9]{4}\.dbc') AS ok FROM landing_files)),
man AS (
  SELECT path, file_name, modification_time, state, year,
         CASE WHEN state IS NOT NULL THEN 'year=' || year || '/state=' || state || '/'
              || replace(file_name, '.dbc', '') || '.parquet' END AS source_key
  FROM q)
SELECT count(*) AS eligible_files FROM man WHERE year >= 2025
