-- Under 3 days short, 3 to 10 medium, anything else (null included) long.
SELECT CAST(trim(DIAS_PERM) AS BIGINT) AS dias_perm,
       CASE WHEN CAST(trim(DIAS_PERM) AS BIGINT) < 3 THEN 'short'
            WHEN CAST(trim(DIAS_PERM) AS BIGINT) BETWEEN 3 AND 10 THEN 'medium'
            ELSE 'long' END AS length_category
FROM admission_records
