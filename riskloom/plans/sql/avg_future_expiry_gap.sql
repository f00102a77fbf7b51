-- Per applicant: mean gap between successive future end dates (leading 0 counts).
WITH loans AS (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR, DAYS_CREDIT_ENDDATE FROM bureau),
fut AS (
  SELECT SK_ID_CURR,
         coalesce(trunc(DAYS_CREDIT_ENDDATE - lag(DAYS_CREDIT_ENDDATE) OVER (
                   PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT_ENDDATE, SK_ID_BUREAU)), 0) AS g
  FROM loans WHERE DAYS_CREDIT_ENDDATE > 0),
m AS (SELECT SK_ID_CURR, avg(g)::DOUBLE AS AVG_ENDDATE_FUTURE FROM fut GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, m.AVG_ENDDATE_FUTURE
FROM (SELECT DISTINCT SK_ID_CURR FROM loans) a LEFT JOIN m USING (SK_ID_CURR)
