-- Model-input features, long form: numerics, annuity over income and pooled indicators.
WITH a AS (SELECT *, 'train' AS split FROM application_train
           UNION ALL BY NAME SELECT *, 'test' AS split FROM application_test),
n AS (SELECT SK_ID_CURR, split, CNT_CHILDREN::DOUBLE AS CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED, OWN_CAR_AGE, HOUR_APPR_PROCESS_START::DOUBLE AS HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, COMMONAREA_AVG, NONLIVINGAREA_MODE, FLAG_DOCUMENT_3::DOUBLE AS FLAG_DOCUMENT_3, AMT_REQ_CREDIT_BUREAU_YEAR,
             CASE WHEN AMT_INCOME_TOTAL = 0 THEN (CASE WHEN AMT_ANNUITY > 0 THEN 'Infinity'::DOUBLE
                                            WHEN AMT_ANNUITY < 0 THEN '-Infinity'::DOUBLE END)
       ELSE AMT_ANNUITY / AMT_INCOME_TOTAL END AS loan_to_income FROM a),
num AS (SELECT * FROM n UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR, split))))),
t AS (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE, WEEKDAY_APPR_PROCESS_START FROM a),
u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
v AS (SELECT SK_ID_CURR, col, val FROM u WHERE val NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')),
levels AS (SELECT DISTINCT col, val FROM v),
hot AS (SELECT i.SK_ID_CURR, i.split, l.col || '_' || l.val AS feature,
               (v.val IS NOT NULL)::DOUBLE AS value
        FROM (SELECT SK_ID_CURR, split FROM a) i CROSS JOIN levels l
        LEFT JOIN v ON v.SK_ID_CURR = i.SK_ID_CURR AND v.col = l.col AND v.val = l.val)
SELECT SK_ID_CURR, split, feature, value::DOUBLE AS value FROM num
UNION ALL SELECT SK_ID_CURR, split, feature, value FROM hot
