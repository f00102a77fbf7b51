-- Training null share of every application column (text tokens count as null).
WITH t AS (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE, WEEKDAY_APPR_PROCESS_START FROM application_train),
n AS (SELECT SK_ID_CURR, CNT_CHILDREN::DOUBLE AS CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED, OWN_CAR_AGE, HOUR_APPR_PROCESS_START::DOUBLE AS HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, COMMONAREA_AVG, NONLIVINGAREA_MODE, FLAG_DOCUMENT_3::DOUBLE AS FLAG_DOCUMENT_3, AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train),
txt AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
num AS (SELECT * FROM n UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
flags AS (SELECT column_name, (val IS NULL OR val IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))::INTEGER AS missing FROM txt
          UNION ALL SELECT column_name, (val IS NULL)::INTEGER FROM num)
SELECT column_name, avg(missing)::DOUBLE AS null_share, avg(missing) < 0.85 AS kept
FROM flags GROUP BY column_name
