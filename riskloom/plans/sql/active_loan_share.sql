-- Per applicant: share of loans whose status is not exactly 'Closed'.
WITH loans AS (SELECT DISTINCT * FROM bureau)
SELECT SK_ID_CURR,
       avg(CASE WHEN CREDIT_ACTIVE IS NOT DISTINCT FROM 'Closed' THEN 0 ELSE 1 END)::DOUBLE
         AS ACTIVE_LOANS_PERCENTAGE_TEST
FROM loans GROUP BY SK_ID_CURR
