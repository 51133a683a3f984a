-- Admissions that good primary care could have avoided, per year and municipality of residence.
WITH ranges AS (
  SELECT left(r, 3) AS low, right(r, 3) AS high
  FROM unnest(string_split('A00-A09 A15-A19 A33-A37 A46 A50-A53 A95 B05-B06 B16 B26 B50-B54 B77 D50 E10-E14 E40-E46 E50-E64 E86 G40-G41 G45-G46 H66 I00-I02 I10-I11 I20 I50 I63-I67 I69 J00-J03 J06 J13-J14 J20-J21 J31 J40-J47 J81 K25-K28 L01-L04 L08 N10-N12 N30 N34 N70-N73 N75-N76 O23', ' ')) AS t(r)),
r AS (SELECT year, trim(MUNIC_RES) AS munic_res, upper(trim(DIAG_PRINC)) AS code FROM admission_records),
m AS (
  SELECT year, munic_res,
         coalesce(code IN ('G000', 'J153', 'J154', 'J158', 'J159', 'J181', 'K920', 'K921', 'K922', 'N390', 'P350'), false)
         OR EXISTS (SELECT 1 FROM ranges WHERE substring(code, 1, 3) BETWEEN low AND high) AS hit
  FROM r)
SELECT year, munic_res, count(*) AS cases, count(*) FILTER (WHERE hit) AS preventable,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM m GROUP BY year, munic_res
