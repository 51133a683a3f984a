-- Distinct codes not of the form letter, two digits, optional digit; cleaned when trimming and upper-casing fixes them.
SELECT DIAG_PRINC AS diag_princ, count(*) AS cases,
       CASE WHEN regexp_full_match(upper(trim(DIAG_PRINC)), '[A-Z][0-9]{2}[0-9]?')
            THEN upper(trim(DIAG_PRINC)) END AS cleaned
FROM admission_records
WHERE DIAG_PRINC IS NOT NULL AND NOT regexp_full_match(DIAG_PRINC, '[A-Z][0-9]{2}[0-9]?')
GROUP BY ALL
