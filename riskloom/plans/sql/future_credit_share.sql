-- Per applicant: share of loans whose planned end date is in the future.
WITH loans AS (SELECT DISTINCT * FROM bureau)
SELECT SK_ID_CURR,
       avg(CASE WHEN DAYS_CREDIT_ENDDATE > 0 THEN 1 ELSE 0 END)::DOUBLE AS CREDIT_ENDDATE_PERCENTAGE
FROM loans GROUP BY SK_ID_CURR
