-- Records and distinct files per (year, state as written).
SELECT year, state, count(*) AS records, count(DISTINCT source_key) AS files
FROM admission_records GROUP BY year, state
