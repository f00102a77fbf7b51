-- Prediction lines with their global position and both fields read as numbers.
WITH l AS (SELECT file_name, line_no, line, string_split(line, ',') AS f,
                  (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS position
           FROM prediction_lines),
p AS (SELECT file_name, line_no, position, len(f) AS n,
             TRY_CAST(trim(f[1]) AS DOUBLE) AS p0, TRY_CAST(trim(f[2]) AS DOUBLE) AS p1 FROM l)
SELECT file_name, line_no, position, p0, p1,
       (n = 2 AND p0 IS NOT NULL AND p1 IS NOT NULL AND isfinite(p0) AND isfinite(p1)) AS ok
FROM p
