WITH payments AS (SELECT DISTINCT * FROM installments_payments),
loans AS (SELECT DISTINCT * FROM bureau),
decisions AS (SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION AS d FROM previous_application
              WHERE NAME_CONTRACT_STATUS = 'Approved' AND DAYS_DECISION IS NOT NULL),
applied AS (
  SELECT a.SK_ID_PREV, count(*) AS n, count(*) FILTER (p.NAME_CONTRACT_STATUS = 'Refused') AS refused
  FROM decisions a JOIN previous_application p ON p.SK_ID_CURR = a.SK_ID_CURR AND p.DAYS_DECISION < a.d GROUP BY 1),
opened AS (
  SELECT a.SK_ID_PREV, count(*) AS n, sum(coalesce(l.AMT_CREDIT_SUM, 0)) AS credit
  FROM decisions a JOIN loans l ON l.SK_ID_CURR = a.SK_ID_CURR AND l.DAYS_CREDIT < a.d
       AND (l.DAYS_ENDDATE_FACT IS NULL OR l.DAYS_ENDDATE_FACT >= a.d) GROUP BY 1),
paid AS (
  SELECT a.SK_ID_PREV, count(*) AS n, count(*) FILTER (p.DAYS_ENTRY_PAYMENT > p.DAYS_INSTALMENT) AS late
  FROM decisions a JOIN payments p ON p.SK_ID_CURR = a.SK_ID_CURR AND p.SK_ID_PREV <> a.SK_ID_PREV AND p.DAYS_ENTRY_PAYMENT < a.d GROUP BY 1),
instalments AS (
  SELECT SK_ID_PREV, max(DAYS_ENTRY_PAYMENT) AS settled, DAYS_INSTALMENT AS due FROM payments
  GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT),
outcome AS (
  SELECT SK_ID_PREV, count(*) FILTER (settled IS NULL) AS unpaid,
         max(CASE WHEN settled IS NOT NULL AND due IS NOT NULL THEN greatest(settled - due, 0) END) AS delay FROM instalments GROUP BY 1)
SELECT d.SK_ID_PREV, d.SK_ID_CURR, coalesce(applied.n, 0) AS APPLICATIONS, coalesce(applied.refused, 0) AS REFUSED,
       coalesce(opened.n, 0) AS OPEN_LOANS, coalesce(opened.credit, 0)::double AS OPEN_CREDIT, coalesce(paid.n, 0) AS PAYMENTS,
       paid.late / paid.n AS LATE_SHARE, outcome.unpaid AS UNPAID, outcome.delay::double AS DELAY_MAX
FROM decisions d LEFT JOIN applied USING (SK_ID_PREV) LEFT JOIN opened USING (SK_ID_PREV)
     LEFT JOIN paid USING (SK_ID_PREV) LEFT JOIN outcome USING (SK_ID_PREV)
