-- Parsed log lines ranked with the latest run (file) first and each run's lines in reverse.
WITH s AS (
    SELECT line_id, file_name, line, strpos(line, '|') AS p1 FROM run_logs
), s2 AS (
    SELECT *, CASE WHEN p1 > 0 THEN strpos(substr(line, p1 + 1), '|') END AS p2r FROM s
), s3 AS (
    SELECT *, CASE WHEN p2r > 0 THEN strpos(substr(line, p1 + p2r + 1), '|') END AS p3r FROM s2
)
SELECT line_id, file_name, row_number() OVER (ORDER BY file_name DESC, line_id DESC) AS rank
FROM s3 WHERE p1 > 0 AND p2r > 0 AND p3r > 0
