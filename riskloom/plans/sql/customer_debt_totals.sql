-- Per applicant: totals of credit, debt and overdue amounts with missing as 0.
WITH loans AS (SELECT DISTINCT * FROM bureau)
SELECT SK_ID_CURR,
       sum(coalesce(AMT_CREDIT_SUM, 0))::DOUBLE AS TOTAL_CUSTOMER_CREDIT,
       sum(coalesce(AMT_CREDIT_SUM_DEBT, 0))::DOUBLE AS TOTAL_CUSTOMER_DEBT,
       sum(coalesce(AMT_CREDIT_SUM_OVERDUE, 0))::DOUBLE AS TOTAL_CUSTOMER_OVERDUE
FROM loans GROUP BY SK_ID_CURR
