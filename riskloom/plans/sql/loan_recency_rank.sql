-- Per loan: 1-based rank from the most recently opened, ties by loan id.
WITH loans AS (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR, DAYS_CREDIT FROM bureau)
SELECT SK_ID_BUREAU, SK_ID_CURR, DAYS_CREDIT,
       row_number() OVER (PARTITION BY SK_ID_CURR
                          ORDER BY DAYS_CREDIT DESC, SK_ID_BUREAU)::INTEGER AS recency_rank
FROM loans
