-- State (case as written), year (two-digit pivot at 68) and month digits of each monthly-form name.
SELECT path, file_name, substring(file_name, 3, 2) AS state,
       TRY_CAST(substring(file_name, 5, 2) AS BIGINT)
         + CASE WHEN TRY_CAST(substring(file_name, 5, 2) AS BIGINT) <= 68 THEN 2000 ELSE 1900 END AS year,
       TRY_CAST(substring(file_name, 7, 2) AS INTEGER) AS month
FROM landing_files
WHERE regexp_full_match(file_name, '(?i)RD[A-Z]{2}[0-9]{4}\.dbc')
