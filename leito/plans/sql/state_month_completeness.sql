-- Per upper-cased state: first and last landed month, months landed, and gaps inside that span.
WITH f AS (
  SELECT DISTINCT upper(state) AS state, year,
         TRY_CAST(substring(regexp_extract(source_key, '([^/]*)\.parquet$', 1), 7, 2) AS INTEGER) AS month
  FROM admission_records),
l AS (SELECT state, year * 12 + month - 1 AS m FROM f WHERE month BETWEEN 1 AND 12)
SELECT state,
       printf('%04d-%02d', min(m) // 12, min(m) % 12 + 1) AS first_month,
       printf('%04d-%02d', max(m) // 12, max(m) % 12 + 1) AS last_month,
       count(*) AS landed_months,
       max(m) - min(m) + 1 - count(*) AS missing_months
FROM l GROUP BY state
