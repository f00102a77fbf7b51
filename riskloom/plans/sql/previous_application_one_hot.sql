-- Every earlier application's text columns as one indicator per level.
WITH t AS (SELECT SK_ID_PREV, NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT, NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY, CHANNEL_TYPE, NAME_YIELD_GROUP, PRODUCT_COMBINATION FROM previous_application),
u AS (SELECT * FROM t UNPIVOT (val FOR col IN (COLUMNS(* EXCLUDE (SK_ID_PREV))))),
levels AS (SELECT DISTINCT col, val FROM u)
SELECT i.SK_ID_PREV, l.col || '_' || l.val AS feature, (u.val IS NOT NULL)::INTEGER AS value
FROM (SELECT SK_ID_PREV FROM t) i CROSS JOIN levels l
LEFT JOIN u ON u.SK_ID_PREV = i.SK_ID_PREV AND u.col = l.col AND u.val = l.val
