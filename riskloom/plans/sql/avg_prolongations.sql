-- Per applicant: mean prolongation count, missing as 0.
WITH loans AS (SELECT DISTINCT * FROM bureau)
SELECT SK_ID_CURR, avg(coalesce(CNT_CREDIT_PROLONG, 0))::DOUBLE AS AVG_CREDITDAYS_PROLONGED
FROM loans GROUP BY SK_ID_CURR
