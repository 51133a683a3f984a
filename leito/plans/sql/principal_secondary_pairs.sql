-- The hundred most frequent (principal, secondary) diagnosis pairs.
WITH g AS (
  SELECT DIAG_PRINC AS diag_princ, DIAG_SECUN AS diag_secun, count(*) AS cases
  FROM admission_records
  WHERE DIAG_PRINC IS NOT NULL AND DIAG_SECUN IS NOT NULL AND DIAG_SECUN <> '0000'
  GROUP BY ALL),
r AS (SELECT CAST(row_number() OVER (ORDER BY cases DESC, diag_princ, diag_secun) AS INTEGER) AS rank, * FROM g)
SELECT rank, diag_princ, diag_secun, cases FROM r WHERE rank <= 100
