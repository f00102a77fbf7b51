-- Distinct bureau loans ending after the application date.
SELECT DISTINCT * FROM bureau WHERE DAYS_CREDIT_ENDDATE > 0
