-- Per applicant: card balance means, distinct status codes and the highest code.
WITH codes AS (
  SELECT level, (row_number() OVER (ORDER BY level) - 1) AS code
  FROM (SELECT DISTINCT coalesce(NAME_CONTRACT_STATUS, 'nan') AS level FROM credit_card_balance)),
r AS (SELECT DISTINCT * FROM credit_card_balance)
SELECT r.SK_ID_CURR,
       avg(r.MONTHS_BALANCE)::DOUBLE AS MONTHS_BALANCE,
       avg(r.AMT_BALANCE)::DOUBLE AS AMT_BALANCE,
       avg(r.AMT_CREDIT_LIMIT_ACTUAL)::DOUBLE AS AMT_CREDIT_LIMIT_ACTUAL,
       avg(r.AMT_DRAWINGS_ATM_CURRENT)::DOUBLE AS AMT_DRAWINGS_ATM_CURRENT,
       avg(r.AMT_DRAWINGS_CURRENT)::DOUBLE AS AMT_DRAWINGS_CURRENT,
       avg(r.AMT_INST_MIN_REGULARITY)::DOUBLE AS AMT_INST_MIN_REGULARITY,
       avg(r.AMT_PAYMENT_CURRENT)::DOUBLE AS AMT_PAYMENT_CURRENT,
       avg(r.AMT_PAYMENT_TOTAL_CURRENT)::DOUBLE AS AMT_PAYMENT_TOTAL_CURRENT,
       avg(r.AMT_TOTAL_RECEIVABLE)::DOUBLE AS AMT_TOTAL_RECEIVABLE,
       avg(r.CNT_DRAWINGS_ATM_CURRENT)::DOUBLE AS CNT_DRAWINGS_ATM_CURRENT,
       avg(r.CNT_DRAWINGS_CURRENT)::DOUBLE AS CNT_DRAWINGS_CURRENT,
       avg(r.CNT_INSTALMENT_MATURE_CUM)::DOUBLE AS CNT_INSTALMENT_MATURE_CUM,
       avg(r.SK_DPD)::DOUBLE AS SK_DPD,
       avg(r.SK_DPD_DEF)::DOUBLE AS SK_DPD_DEF,
       count(DISTINCT c.code) AS NUNIQUE_STATUS,
       max(c.code)::BIGINT AS NUNIQUE_STATUS2
FROM r JOIN codes c ON c.level = coalesce(r.NAME_CONTRACT_STATUS, 'nan')
GROUP BY r.SK_ID_CURR
