-- One indicator per pooled text level for every applicant of either table.
WITH a AS (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE, WEEKDAY_APPR_PROCESS_START FROM application_train
           UNION ALL SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE, WEEKDAY_APPR_PROCESS_START FROM application_test),
u AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
v AS (SELECT SK_ID_CURR, col, val FROM u WHERE val NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')),
levels AS (SELECT DISTINCT col, val FROM v)
SELECT i.SK_ID_CURR, l.col || '_' || l.val AS feature,
       (v.val IS NOT NULL)::INTEGER AS value
FROM (SELECT SK_ID_CURR FROM a) i CROSS JOIN levels l
LEFT JOIN v ON v.SK_ID_CURR = i.SK_ID_CURR AND v.col = l.col AND v.val = l.val
