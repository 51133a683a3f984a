-- State-months inside the landed period without a landed file.
WITH f AS (
  SELECT DISTINCT upper(state) AS state, year,
         TRY_CAST(substring(regexp_extract(source_key, '([^/]*)\.parquet$', 1), 7, 2) AS INTEGER) AS month
  FROM admission_records),
l AS (SELECT * FROM f WHERE month BETWEEN 1 AND 12),
b AS (SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM l),
s AS (SELECT DISTINCT state FROM l),
e AS (SELECT s.state, CAST(m // 12 AS BIGINT) AS year, CAST(m % 12 + 1 AS INTEGER) AS month
      FROM s, b, range(b.lo, b.hi + 1) r(m))
SELECT state, year, month FROM e
EXCEPT SELECT state, year, month FROM l
