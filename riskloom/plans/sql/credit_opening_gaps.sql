-- Per loan: previous (more recent) opening day minus its own, 0 for the newest.
WITH loans AS (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR, DAYS_CREDIT FROM bureau)
SELECT SK_ID_BUREAU, SK_ID_CURR,
       coalesce(lag(DAYS_CREDIT) OVER (PARTITION BY SK_ID_CURR
                                       ORDER BY DAYS_CREDIT DESC, SK_ID_BUREAU) - DAYS_CREDIT,
                0)::BIGINT AS DAYS_DIFF
FROM loans
