-- Two-digit years 00-68 map to 20xx, 69-99 to 19xx.
SELECT file_name, yy, yy + CASE WHEN yy <= 68 THEN 2000 ELSE 1900 END AS year
FROM (SELECT file_name, TRY_CAST(substring(file_name, 5, 2) AS BIGINT) AS yy
      FROM landing_files WHERE regexp_full_match(file_name, '(?i)RD[A-Z]{2}[0-9]{4}\.dbc'))
