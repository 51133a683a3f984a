-- Files holding exactly repeated records: rows, distinct rows and extra copies.
WITH d AS (SELECT source_key, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM admission_records) GROUP BY source_key),
r AS (SELECT source_key, count(*) AS records FROM admission_records GROUP BY source_key)
SELECT r.source_key, r.records, d.distinct_records, r.records - d.distinct_records AS extra_copies
FROM r JOIN d USING (source_key) WHERE r.records > d.distinct_records
