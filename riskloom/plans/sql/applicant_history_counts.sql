-- Per applicant of either table: distinct rows in each history source, null when none.
WITH apps AS (SELECT SK_ID_CURR, 'train' AS split FROM application_train
              UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
loans AS (SELECT DISTINCT * FROM bureau),
bl AS (SELECT SK_ID_CURR, count(*) AS bureau_loans FROM loans GROUP BY 1),
bm AS (SELECT o.SK_ID_CURR, count(*) AS bureau_months
       FROM (SELECT DISTINCT * FROM bureau_balance) m
       JOIN (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM loans) o USING (SK_ID_BUREAU)
       GROUP BY 1),
pa AS (SELECT SK_ID_CURR, count(*) AS previous_apps FROM (SELECT DISTINCT * FROM previous_application) GROUP BY 1),
pr AS (SELECT SK_ID_CURR, count(*) AS pos_rows FROM (SELECT DISTINCT * FROM pos_cash_balance) GROUP BY 1),
cr AS (SELECT SK_ID_CURR, count(*) AS card_rows FROM (SELECT DISTINCT * FROM credit_card_balance) GROUP BY 1),
ir AS (SELECT SK_ID_CURR, count(*) AS payment_rows FROM (SELECT DISTINCT * FROM installments_payments) GROUP BY 1)
SELECT a.SK_ID_CURR, a.split, bl.bureau_loans, bm.bureau_months, pa.previous_apps, pr.pos_rows,
       cr.card_rows, ir.payment_rows
FROM apps a LEFT JOIN bl USING (SK_ID_CURR) LEFT JOIN bm USING (SK_ID_CURR)
LEFT JOIN pa USING (SK_ID_CURR) LEFT JOIN pr USING (SK_ID_CURR) LEFT JOIN cr USING (SK_ID_CURR)
LEFT JOIN ir USING (SK_ID_CURR)
