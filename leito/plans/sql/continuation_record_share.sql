-- Main ('1') and continuation ('5') records per (year, upper-cased state).
SELECT year, upper(state) AS state, count(*) AS records,
       count(*) FILTER (WHERE trim(IDENT) = '1') AS main_records,
       count(*) FILTER (WHERE trim(IDENT) = '5') AS continuation_records,
       count(*) FILTER (WHERE trim(IDENT) = '5') / count(*) AS continuation_share
FROM admission_records GROUP BY ALL
