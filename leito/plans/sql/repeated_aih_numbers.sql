-- Authorization numbers carried by two or more distinct records.
WITH d AS (SELECT DISTINCT * FROM admission_records WHERE N_AIH IS NOT NULL)
SELECT N_AIH AS n_aih, count(*) AS records, count(DISTINCT source_key) AS files,
       count(*) FILTER (WHERE IDENT = '5') AS continuations
FROM d GROUP BY N_AIH HAVING count(*) >= 2
