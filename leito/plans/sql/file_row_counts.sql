-- Per landed file: its year and state, rows, and distinct rows.
SELECT source_key, min(year) AS year, min(state) AS state, count(*) AS records,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM admission_records x WHERE x.source_key = a.source_key)) AS distinct_records
FROM admission_records a GROUP BY source_key
