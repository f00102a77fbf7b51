-- Per loan: 0 when the status is exactly 'Closed', else 1.
SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR,
       (CASE WHEN CREDIT_ACTIVE IS NOT DISTINCT FROM 'Closed' THEN 0 ELSE 1 END)::INTEGER
         AS CREDIT_ACTIVE_BINARY
FROM bureau
