-- Distinct payment rows (all eight columns compared, nulls equal).
SELECT DISTINCT * FROM installments_payments
