-- Share of admissions treated outside the municipality of residence per (year, state).
WITH g AS (
  SELECT year, upper(state) AS state,
         count(*) FILTER (WHERE MUNIC_RES IS NOT NULL AND MUNIC_MOV IS NOT NULL) AS checked,
         count(*) FILTER (WHERE MUNIC_RES IS NOT NULL AND MUNIC_MOV IS NOT NULL
                          AND trim(MUNIC_RES) <> trim(MUNIC_MOV)) AS elsewhere
  FROM admission_records GROUP BY ALL)
SELECT year, state, checked, elsewhere, CASE WHEN checked > 0 THEN elsewhere / checked END AS elsewhere_share
FROM g
