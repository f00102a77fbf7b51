-- Monthly statuses whose loan appears in no bureau row, repeats kept.
SELECT bb.* FROM bureau_balance bb
WHERE NOT EXISTS (SELECT 1 FROM bureau b WHERE b.SK_ID_BUREAU = bb.SK_ID_BUREAU)
