-- Test applicant n in ascending id takes the second number of prediction line n.
WITH a AS (SELECT SK_ID_CURR, row_number() OVER (ORDER BY SK_ID_CURR) AS n FROM application_test),
l AS (SELECT TRY_CAST(trim(string_split(line, ',')[2]) AS DOUBLE) AS TARGET,
             row_number() OVER (ORDER BY file_name, line_no) AS n FROM prediction_lines)
SELECT a.SK_ID_CURR, l.TARGET FROM a JOIN l USING (n)
