-- Per applicant: point-of-sale means, distinct status codes and the highest code.
WITH codes AS (
  SELECT level, (row_number() OVER (ORDER BY level) - 1) AS code
  FROM (SELECT DISTINCT coalesce(NAME_CONTRACT_STATUS, 'nan') AS level FROM pos_cash_balance)),
r AS (SELECT DISTINCT * FROM pos_cash_balance)
SELECT r.SK_ID_CURR,
       avg(r.MONTHS_BALANCE)::DOUBLE AS MONTHS_BALANCE,
       avg(r.CNT_INSTALMENT)::DOUBLE AS CNT_INSTALMENT,
       avg(r.CNT_INSTALMENT_FUTURE)::DOUBLE AS CNT_INSTALMENT_FUTURE,
       avg(r.SK_DPD)::DOUBLE AS SK_DPD,
       avg(r.SK_DPD_DEF)::DOUBLE AS SK_DPD_DEF,
       count(DISTINCT c.code) AS NUNIQUE_STATUS,
       max(c.code)::BIGINT AS NUNIQUE_STATUS2
FROM r JOIN codes c ON c.level = coalesce(r.NAME_CONTRACT_STATUS, 'nan')
GROUP BY r.SK_ID_CURR
