-- Per applicant: means of numerics, shares of every text level and the number of earlier applications.
WITH p AS (SELECT * FROM previous_application),
n AS (SELECT SK_ID_CURR, AMT_ANNUITY::DOUBLE AS AMT_ANNUITY, AMT_APPLICATION::DOUBLE AS AMT_APPLICATION, AMT_CREDIT::DOUBLE AS AMT_CREDIT, AMT_DOWN_PAYMENT::DOUBLE AS AMT_DOWN_PAYMENT, AMT_GOODS_PRICE::DOUBLE AS AMT_GOODS_PRICE, HOUR_APPR_PROCESS_START::DOUBLE AS HOUR_APPR_PROCESS_START, RATE_DOWN_PAYMENT::DOUBLE AS RATE_DOWN_PAYMENT, RATE_INTEREST_PRIMARY::DOUBLE AS RATE_INTEREST_PRIMARY, DAYS_DECISION::DOUBLE AS DAYS_DECISION, SELLERPLACE_AREA::DOUBLE AS SELLERPLACE_AREA, CNT_PAYMENT::DOUBLE AS CNT_PAYMENT, DAYS_FIRST_DUE::DOUBLE AS DAYS_FIRST_DUE, DAYS_LAST_DUE::DOUBLE AS DAYS_LAST_DUE, NFLAG_INSURED_ON_APPROVAL::DOUBLE AS NFLAG_INSURED_ON_APPROVAL FROM p),
num AS (SELECT * FROM n UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))),
means AS (SELECT SK_ID_CURR, feature, avg(v)::DOUBLE AS value FROM num GROUP BY SK_ID_CURR, feature),
t AS (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT, NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS, CODE_REJECT_REASON, NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY, CHANNEL_TYPE, NAME_YIELD_GROUP, PRODUCT_COMBINATION FROM p),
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
UNION ALL SELECT SK_ID_CURR, 'nb_app' AS feature, n::DOUBLE AS value FROM cnt
