-- Open orders that the panel listed as shipping on some day and that have no label yet.
WITH newest AS (
    SELECT trim(txn_id) AS txn_id, CAST((inserted_at AT TIME ZONE 'UTC') - INTERVAL 6 HOUR AS DATE) AS day, status_name,
           row_number() OVER (PARTITION BY trim(txn_id), CAST((inserted_at AT TIME ZONE 'UTC') - INTERVAL 6 HOUR AS DATE)
                              ORDER BY inserted_at DESC, snapshot_id DESC) AS rn
    FROM status_snapshots
), due AS (
    SELECT txn_id, day FROM newest WHERE rn = 1 AND trim(status_name) = 'Envíos de hoy'
), cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1 AND state <> 'cancel' AND effective_date IS NULL
), keys AS (
    SELECT order_id, so_name, channel_ref AS key FROM cur UNION SELECT order_id, so_name, pack_id FROM cur
), listed AS (
    SELECT order_id, so_name, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days
    FROM keys JOIN due ON txn_id = key WHERE trim(key) NOT IN ('', 'False', 'NULL', 'None')
    GROUP BY ALL
), settled AS (
    SELECT order_id FROM ledger
    WHERE trim(status) IN ('guide_obtained', 'picked_up', 'shipped', 'delivered', 'cancelled') OR already_printed
), last AS (
    SELECT order_id, failure_reason, count(*) OVER (PARTITION BY order_id) AS attempts,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, id DESC) AS rn
    FROM ledger
)
SELECT l.order_id, l.so_name, first_day, last_day, days, coalesce(attempts, 0) AS attempts, failure_reason AS last_reason
FROM listed l LEFT JOIN last ON last.order_id = l.order_id AND rn = 1
WHERE l.order_id NOT IN (SELECT order_id FROM settled)
