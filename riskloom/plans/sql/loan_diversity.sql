-- Per applicant: loans, distinct loan types and loans per type.
WITH loans AS (SELECT DISTINCT * FROM bureau)
SELECT SK_ID_CURR,
       count(*) AS BUREAU_LOAN_COUNT,
       count(DISTINCT CREDIT_TYPE) AS BUREAU_LOAN_TYPES,
       CASE WHEN count(DISTINCT CREDIT_TYPE) = 0 THEN 'Infinity'::DOUBLE
            ELSE count(*)::DOUBLE / count(DISTINCT CREDIT_TYPE) END AS AVERAGE_LOAN_TYPE
FROM loans GROUP BY SK_ID_CURR
