-- Per loan: gap to the previous future end date of the applicant; null if not future.
WITH loans AS (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR, DAYS_CREDIT_ENDDATE FROM bureau),
fut AS (
  SELECT SK_ID_BUREAU,
         coalesce(trunc(DAYS_CREDIT_ENDDATE - lag(DAYS_CREDIT_ENDDATE) OVER (
                   PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT_ENDDATE, SK_ID_BUREAU)), 0)::BIGINT
           AS DAYS_ENDDATE_DIFF
  FROM loans WHERE DAYS_CREDIT_ENDDATE > 0)
SELECT l.SK_ID_BUREAU, l.SK_ID_CURR, f.DAYS_ENDDATE_DIFF
FROM loans l LEFT JOIN fut f USING (SK_ID_BUREAU)
