-- Per history table: input rows, repeated copies, distinct orphans and distinct clean rows.
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test),
prevs AS (SELECT DISTINCT SK_ID_PREV FROM previous_application),
loans AS (SELECT DISTINCT SK_ID_BUREAU FROM bureau),
t AS (
  SELECT 'bureau' AS table_name, (SELECT count(*) FROM bureau) AS rows_in,
         count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps) OR SK_ID_CURR IS NULL) AS orphans,
         count(*) FILTER (WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps)) AS rows_out
  FROM (SELECT DISTINCT * FROM bureau)
  UNION ALL
  SELECT 'previous_application', (SELECT count(*) FROM previous_application),
         count(*) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps) OR SK_ID_CURR IS NULL),
         count(*) FILTER (WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps))
  FROM (SELECT DISTINCT * FROM previous_application)
  UNION ALL
  SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance),
         count(*) FILTER (WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM loans) OR SK_ID_BUREAU IS NULL),
         count(*) FILTER (WHERE SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM loans))
  FROM (SELECT DISTINCT * FROM bureau_balance)
  UNION ALL
  SELECT 'pos_cash_balance', (SELECT count(*) FROM pos_cash_balance),
         count(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM prevs) OR SK_ID_PREV IS NULL),
         count(*) FILTER (WHERE SK_ID_PREV IN (SELECT SK_ID_PREV FROM prevs))
  FROM (SELECT DISTINCT * FROM pos_cash_balance)
  UNION ALL
  SELECT 'credit_card_balance', (SELECT count(*) FROM credit_card_balance),
         count(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM prevs) OR SK_ID_PREV IS NULL),
         count(*) FILTER (WHERE SK_ID_PREV IN (SELECT SK_ID_PREV FROM prevs))
  FROM (SELECT DISTINCT * FROM credit_card_balance)
  UNION ALL
  SELECT 'installments_payments', (SELECT count(*) FROM installments_payments),
         count(*) FILTER (WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM prevs) OR SK_ID_PREV IS NULL),
         count(*) FILTER (WHERE SK_ID_PREV IN (SELECT SK_ID_PREV FROM prevs))
  FROM (SELECT DISTINCT * FROM installments_payments))
SELECT table_name, rows_in, rows_in - orphans - rows_out AS repeats, orphans, rows_out FROM t
