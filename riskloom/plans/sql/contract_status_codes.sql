-- Status code tables: distinct statuses (null as 'nan') numbered in code-point order.
SELECT 'pos_cash_balance' AS table_name, level, (row_number() OVER (ORDER BY level) - 1)::INTEGER AS code
FROM (SELECT DISTINCT coalesce(NAME_CONTRACT_STATUS, 'nan') AS level FROM pos_cash_balance)
UNION ALL
SELECT 'credit_card_balance', level, (row_number() OVER (ORDER BY level) - 1)::INTEGER
FROM (SELECT DISTINCT coalesce(NAME_CONTRACT_STATUS, 'nan') AS level FROM credit_card_balance)
