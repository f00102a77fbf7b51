WITH months AS (
  SELECT l.SK_ID_CURR, m.MONTHS_BALANCE, 1 AS loan, CASE WHEN STATUS IN ('0', '1', '2', '3', '4', '5') THEN STATUS::int END AS worst,
         NULL AS contract, NULL AS instalments, NULL AS card, NULL AS balance, NULL AS lim, NULL AS late
  FROM (SELECT DISTINCT * FROM bureau_balance) m JOIN (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau) l USING (SK_ID_BUREAU)
  UNION ALL
  SELECT SK_ID_CURR, MONTHS_BALANCE, NULL, NULL, 1, CNT_INSTALMENT_FUTURE, NULL, NULL, NULL, SK_DPD
  FROM (SELECT DISTINCT * FROM pos_cash_balance)
  UNION ALL
  SELECT SK_ID_CURR, MONTHS_BALANCE, NULL, NULL, NULL, NULL, 1, AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL, SK_DPD
  FROM (SELECT DISTINCT * FROM credit_card_balance))
SELECT SK_ID_CURR, MONTHS_BALANCE, count(loan) AS LOANS, max(worst) AS LOANS_WORST, count(contract) AS CONTRACTS,
       sum(instalments)::double AS INSTALMENTS_LEFT, count(card) AS CARDS, sum(balance)::double AS CARD_BALANCE,
       sum(lim)::bigint AS CARD_LIMIT, max(late)::bigint AS DAYS_LATE
FROM months GROUP BY SK_ID_CURR, MONTHS_BALANCE
