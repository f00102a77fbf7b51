WITH instalments AS (
  SELECT SK_ID_CURR, AMT_INSTALMENT AS due, max(DAYS_ENTRY_PAYMENT) AS settled,
         max(DAYS_ENTRY_PAYMENT) - DAYS_INSTALMENT AS late, sum(coalesce(AMT_PAYMENT, 0)) AS paid
  FROM (SELECT DISTINCT * FROM installments_payments)
  GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT)
SELECT SK_ID_CURR, count(*) AS INSTALMENTS, count(*) FILTER (WHERE settled IS NULL) AS UNPAID,
       avg(CAST(late > 0 AS DOUBLE)) AS LATE_SHARE,
       avg(CASE WHEN late > 0 THEN late WHEN late <= 0 THEN 0 END) AS DELAY_MEAN,
       max(CASE WHEN late > 0 THEN late WHEN late <= 0 THEN 0 END) AS DELAY_MAX,
       CASE WHEN sum(due) <> 0 THEN sum(paid) / sum(due)
            WHEN sum(paid) > 0 THEN 'Infinity'::DOUBLE WHEN sum(paid) < 0 THEN '-Infinity'::DOUBLE END AS PAID_RATIO
FROM instalments GROUP BY SK_ID_CURR
