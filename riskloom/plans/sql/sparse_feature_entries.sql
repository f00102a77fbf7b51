-- Stored entries of the numeric application matrix: non-zero values, null as -1.
WITH a AS (SELECT SK_ID_CURR, CNT_CHILDREN::DOUBLE AS CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED, OWN_CAR_AGE, HOUR_APPR_PROCESS_START::DOUBLE AS HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, COMMONAREA_AVG, NONLIVINGAREA_MODE, FLAG_DOCUMENT_3::DOUBLE AS FLAG_DOCUMENT_3, AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train
           UNION ALL SELECT SK_ID_CURR, CNT_CHILDREN::DOUBLE AS CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED, OWN_CAR_AGE, HOUR_APPR_PROCESS_START::DOUBLE AS HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, COMMONAREA_AVG, NONLIVINGAREA_MODE, FLAG_DOCUMENT_3::DOUBLE AS FLAG_DOCUMENT_3, AMT_REQ_CREDIT_BUREAU_YEAR FROM application_test),
u AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
idx AS (SELECT * FROM (VALUES ('CNT_CHILDREN', 0), ('AMT_INCOME_TOTAL', 1), ('AMT_CREDIT', 2), ('AMT_ANNUITY', 3), ('AMT_GOODS_PRICE', 4), ('DAYS_BIRTH', 5), ('DAYS_EMPLOYED', 6), ('OWN_CAR_AGE', 7), ('HOUR_APPR_PROCESS_START', 8), ('EXT_SOURCE_1', 9), ('EXT_SOURCE_2', 10), ('EXT_SOURCE_3', 11), ('APARTMENTS_AVG', 12), ('COMMONAREA_AVG', 13), ('NONLIVINGAREA_MODE', 14), ('FLAG_DOCUMENT_3', 15), ('AMT_REQ_CREDIT_BUREAU_YEAR', 16)) t(col, idx))
SELECT u.SK_ID_CURR, idx.idx::INTEGER AS idx, coalesce(u.val, -1.0)::DOUBLE AS value
FROM u JOIN idx USING (col) WHERE u.val IS NULL OR u.val <> 0
