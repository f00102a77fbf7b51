-- Per loan: 1 when the planned end date is after the application date.
SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR,
       (CASE WHEN DAYS_CREDIT_ENDDATE > 0 THEN 1 ELSE 0 END)::INTEGER AS CREDIT_ENDDATE_BINARY
FROM bureau
