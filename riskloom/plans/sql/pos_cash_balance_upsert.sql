-- The keyed table after merging every point-of-sale row: its distinct rows.
SELECT DISTINCT * FROM pos_cash_balance
