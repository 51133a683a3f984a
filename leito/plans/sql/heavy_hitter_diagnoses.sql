-- Diagnosis codes holding at least one percent of all records, with their share.
WITH g AS (SELECT DIAG_PRINC AS diag_princ, count(*) AS cases FROM admission_records
           WHERE DIAG_PRINC IS NOT NULL GROUP BY ALL)
SELECT diag_princ, cases / (SELECT count(*) FROM admission_records) AS est_share
FROM g WHERE cases / (SELECT count(*) FROM admission_records) >= 0.01
