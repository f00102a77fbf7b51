-- Per text column of both application tables: nulls and exact missing tokens.
WITH a AS (SELECT 'application_train' AS table_name, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE, WEEKDAY_APPR_PROCESS_START FROM application_train
           UNION ALL SELECT 'application_test', NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE, WEEKDAY_APPR_PROCESS_START FROM application_test),
u AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(* EXCLUDE (table_name)))))
SELECT table_name, column_name, count(*) FILTER (WHERE val IS NULL) AS nulls,
       count(*) FILTER (WHERE val IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS tokens
FROM u GROUP BY table_name, column_name
