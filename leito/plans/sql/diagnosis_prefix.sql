-- First three characters of every principal diagnosis, as stored.
SELECT DIAG_PRINC AS diag_princ, substring(DIAG_PRINC, 1, 3) AS prefix
FROM admission_records
