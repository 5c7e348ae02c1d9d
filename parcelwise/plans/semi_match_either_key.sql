-- Current orders with any snapshot under their reference or cart id.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), o AS (
    SELECT order_id, channel_ref,
           CASE WHEN trim(pack_id) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE pack_id END AS pack_id FROM cur
), t AS (SELECT DISTINCT trim(txn_id) AS txn FROM status_snapshots)
SELECT order_id, channel_ref, pack_id FROM o
WHERE channel_ref IN (SELECT txn FROM t) OR pack_id IN (SELECT txn FROM t)
