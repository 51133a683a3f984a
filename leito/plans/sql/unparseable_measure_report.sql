-- Per measure column: nulls and non-null values the strict conversion rejects.
WITH a AS (SELECT * FROM admission_records)
SELECT 'DIAS_PERM' AS column_name, count(*) FILTER (WHERE DIAS_PERM IS NULL) AS nulls,
       count(*) FILTER (WHERE DIAS_PERM IS NOT NULL AND NOT regexp_full_match(trim(DIAS_PERM), '[+-]?[0-9]+')) AS failures FROM a
UNION ALL
SELECT 'MORTE', count(*) FILTER (WHERE MORTE IS NULL),
       count(*) FILTER (WHERE MORTE IS NOT NULL AND NOT regexp_full_match(trim(MORTE), '[+-]?[0-9]+')) FROM a
UNION ALL
SELECT 'IDADE', count(*) FILTER (WHERE IDADE IS NULL),
       count(*) FILTER (WHERE IDADE IS NOT NULL AND NOT regexp_full_match(trim(IDADE), '[+-]?[0-9]+')) FROM a
UNION ALL
SELECT 'VAL_TOT', count(*) FILTER (WHERE VAL_TOT IS NULL),
       count(*) FILTER (WHERE VAL_TOT IS NOT NULL
                        AND NOT regexp_full_match(trim(VAL_TOT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) FROM a
