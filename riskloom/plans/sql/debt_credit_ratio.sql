-- Per applicant: total debt over total credit, missing amounts as 0, unguarded division.
WITH loans AS (SELECT DISTINCT * FROM bureau),
t AS (SELECT SK_ID_CURR, sum(coalesce(AMT_CREDIT_SUM_DEBT, 0)) AS d,
             sum(coalesce(AMT_CREDIT_SUM, 0)) AS c
      FROM loans GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR,
       CASE WHEN c = 0 THEN (CASE WHEN d > 0 THEN 'Infinity'::DOUBLE
                                  WHEN d < 0 THEN '-Infinity'::DOUBLE END)
            ELSE d / c END AS DEBT_CREDIT_RATIO
FROM t
