-- Per applicant: total overdue over total debt, missing amounts as 0, unguarded division.
WITH loans AS (SELECT DISTINCT * FROM bureau),
t AS (SELECT SK_ID_CURR, sum(coalesce(AMT_CREDIT_SUM_OVERDUE, 0)) AS o,
             sum(coalesce(AMT_CREDIT_SUM_DEBT, 0)) AS d
      FROM loans GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR,
       CASE WHEN d = 0 THEN (CASE WHEN o > 0 THEN 'Infinity'::DOUBLE
                                  WHEN o < 0 THEN '-Infinity'::DOUBLE END)
            ELSE o / d END AS OVERDUE_DEBT_RATIO
FROM t
