-- Per bureau loan and non-null status: number of distinct monthly rows.
SELECT SK_ID_BUREAU, STATUS, count(*) AS n
FROM (SELECT DISTINCT * FROM bureau_balance) WHERE STATUS IS NOT NULL
GROUP BY SK_ID_BUREAU, STATUS
