-- Panel history as periods of one status per transaction.
WITH counted AS (
    SELECT regexp_replace(txn_id, '^\s+|\s+$', '', 'g') AS txn_id, inserted_at,
           arg_max(regexp_replace(status_name, '^\s+|\s+$', '', 'g'), snapshot_id) AS status_name
    FROM status_snapshots GROUP BY 1, 2
), flagged AS (
    SELECT *, CASE WHEN status_name = lag(status_name) OVER w THEN 0 ELSE 1 END AS starts
    FROM counted WINDOW w AS (PARTITION BY txn_id ORDER BY inserted_at)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY txn_id ORDER BY inserted_at) AS period FROM flagged
), periods AS (
    SELECT txn_id, CAST(period AS BIGINT) AS period, min(status_name) AS status_name, min(inserted_at) AS started_at,
           count(*) AS snapshots
    FROM numbered GROUP BY ALL
)
SELECT txn_id, period, status_name, started_at, lead(started_at) OVER (PARTITION BY txn_id ORDER BY period) AS ended_at,
       snapshots
FROM periods
