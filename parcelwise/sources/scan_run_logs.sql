-- Parsed log lines; lines with fewer than three pipes are left out.
WITH s AS (
    SELECT line_id, file_name, line, strpos(line, '|') AS p1 FROM run_logs
), s2 AS (
    SELECT *, CASE WHEN p1 > 0 THEN strpos(substr(line, p1 + 1), '|') END AS p2r FROM s
), s3 AS (
    SELECT *, p1 + p2r AS p2, CASE WHEN p2r > 0 THEN strpos(substr(line, p1 + p2r + 1), '|') END AS p3r FROM s2
), parts AS (
    SELECT line_id, file_name, substr(line, 1, p1 - 1) AS clock, substr(line, p1 + 1, p2 - p1 - 1) AS logger,
           substr(line, p2 + 1, p3r - 1) AS level, substr(line, p2 + p3r + 1) AS message
    FROM s3 WHERE p1 > 0 AND p2r > 0 AND p3r > 0
), t AS (
    SELECT *, coalesce(try_strptime(clock, '%Y-%m-%d %H:%M:%S'), try_strptime(clock, '%Y-%d-%m %I:%M:%S %p')) AS ts FROM parts
)
SELECT line_id, file_name, ts, trim(logger) AS logger, trim(level) AS level, message, ts IS NOT NULL AS ok FROM t
