-- Unlabelled sparse lines of the test applicants with their position in id order.
WITH n AS (SELECT SK_ID_CURR, CNT_CHILDREN::DOUBLE AS CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED, OWN_CAR_AGE, HOUR_APPR_PROCESS_START::DOUBLE AS HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, COMMONAREA_AVG, NONLIVINGAREA_MODE, FLAG_DOCUMENT_3::DOUBLE AS FLAG_DOCUMENT_3, AMT_REQ_CREDIT_BUREAU_YEAR FROM application_test),
u AS (SELECT * FROM n UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
idx AS (SELECT * FROM (VALUES ('CNT_CHILDREN', 0), ('AMT_INCOME_TOTAL', 1), ('AMT_CREDIT', 2), ('AMT_ANNUITY', 3), ('AMT_GOODS_PRICE', 4), ('DAYS_BIRTH', 5), ('DAYS_EMPLOYED', 6), ('OWN_CAR_AGE', 7), ('HOUR_APPR_PROCESS_START', 8), ('EXT_SOURCE_1', 9), ('EXT_SOURCE_2', 10), ('EXT_SOURCE_3', 11), ('APARTMENTS_AVG', 12), ('COMMONAREA_AVG', 13), ('NONLIVINGAREA_MODE', 14), ('FLAG_DOCUMENT_3', 15), ('AMT_REQ_CREDIT_BUREAU_YEAR', 16)) t(col, idx)),
e AS (SELECT SK_ID_CURR, idx, coalesce(val, -1.0) AS v FROM u JOIN idx USING (col)
      WHERE val IS NULL OR val <> 0),
p AS (SELECT SK_ID_CURR, string_agg(idx || ':' || printf('%.6f', v), ' ' ORDER BY idx) AS pairs
      FROM e GROUP BY SK_ID_CURR)
SELECT t.SK_ID_CURR, (row_number() OVER (ORDER BY t.SK_ID_CURR) - 1)::BIGINT AS row_no,
       coalesce(p.pairs, '') AS line
FROM application_test t LEFT JOIN p USING (SK_ID_CURR)
