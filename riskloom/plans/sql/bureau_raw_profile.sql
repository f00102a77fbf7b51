-- Per applicant: means of raw bureau numerics, shares of every text level and the loan count.
WITH p AS (SELECT DISTINCT * FROM bureau),
n AS (SELECT SK_ID_CURR, DAYS_CREDIT::DOUBLE AS DAYS_CREDIT, CREDIT_DAY_OVERDUE::DOUBLE AS CREDIT_DAY_OVERDUE, DAYS_CREDIT_ENDDATE::DOUBLE AS DAYS_CREDIT_ENDDATE, DAYS_ENDDATE_FACT::DOUBLE AS DAYS_ENDDATE_FACT, AMT_CREDIT_MAX_OVERDUE::DOUBLE AS AMT_CREDIT_MAX_OVERDUE, CNT_CREDIT_PROLONG::DOUBLE AS CNT_CREDIT_PROLONG, AMT_CREDIT_SUM::DOUBLE AS AMT_CREDIT_SUM, AMT_CREDIT_SUM_DEBT::DOUBLE AS AMT_CREDIT_SUM_DEBT, AMT_CREDIT_SUM_LIMIT::DOUBLE AS AMT_CREDIT_SUM_LIMIT, AMT_CREDIT_SUM_OVERDUE::DOUBLE AS AMT_CREDIT_SUM_OVERDUE, DAYS_CREDIT_UPDATE::DOUBLE AS DAYS_CREDIT_UPDATE, AMT_ANNUITY::DOUBLE AS AMT_ANNUITY FROM p),
num AS (SELECT * FROM n UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
means AS (SELECT SK_ID_CURR, feature, avg(v)::DOUBLE AS value FROM num GROUP BY SK_ID_CURR, feature),
t AS (SELECT SK_ID_CURR, CREDIT_ACTIVE, CREDIT_CURRENCY, CREDIT_TYPE FROM p),
u AS (SELECT * FROM t UNPIVOT (val FOR col IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
levels AS (SELECT DISTINCT col, val FROM u),
cnt AS (SELECT SK_ID_CURR, count(*) AS n FROM p GROUP BY SK_ID_CURR),
hits AS (SELECT SK_ID_CURR, col, val, count(*) AS k FROM u GROUP BY SK_ID_CURR, col, val),
shares AS (SELECT c.SK_ID_CURR, l.col || '_' || l.val AS feature,
                  coalesce(h.k, 0)::DOUBLE / c.n AS value
           FROM cnt c CROSS JOIN levels l
           LEFT JOIN hits h ON h.SK_ID_CURR = c.SK_ID_CURR AND h.col = l.col AND h.val = l.val)
SELECT SK_ID_CURR, feature, value FROM means
UNION ALL SELECT SK_ID_CURR, feature, value FROM shares
UNION ALL SELECT SK_ID_CURR, 'buro_count' AS feature, n::DOUBLE AS value FROM cnt
