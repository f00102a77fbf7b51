-- Per distinct bureau loan: months per status (null if none), month count, first and last month.
WITH months AS (SELECT DISTINCT * FROM bureau_balance),
s AS (
  SELECT SK_ID_BUREAU,
         sum(CASE WHEN STATUS = '0' THEN 1 END)::BIGINT AS STATUS_0,
         sum(CASE WHEN STATUS = '1' THEN 1 END)::BIGINT AS STATUS_1,
         sum(CASE WHEN STATUS = '2' THEN 1 END)::BIGINT AS STATUS_2,
         sum(CASE WHEN STATUS = '3' THEN 1 END)::BIGINT AS STATUS_3,
         sum(CASE WHEN STATUS = '4' THEN 1 END)::BIGINT AS STATUS_4,
         sum(CASE WHEN STATUS = '5' THEN 1 END)::BIGINT AS STATUS_5,
         sum(CASE WHEN STATUS = 'C' THEN 1 END)::BIGINT AS STATUS_C,
         sum(CASE WHEN STATUS = 'X' THEN 1 END)::BIGINT AS STATUS_X,
         count(*) AS MONTHS_COUNT,
         min(MONTHS_BALANCE) AS MONTHS_MIN,
         max(MONTHS_BALANCE) AS MONTHS_MAX
  FROM months GROUP BY SK_ID_BUREAU)
SELECT b.SK_ID_BUREAU, s.STATUS_0, s.STATUS_1, s.STATUS_2, s.STATUS_3, s.STATUS_4, s.STATUS_5,
       s.STATUS_C, s.STATUS_X, s.MONTHS_COUNT, s.MONTHS_MIN, s.MONTHS_MAX
FROM (SELECT DISTINCT SK_ID_BUREAU FROM bureau) b LEFT JOIN s USING (SK_ID_BUREAU)
