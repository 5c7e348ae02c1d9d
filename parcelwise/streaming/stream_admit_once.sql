-- Each order once, with its earliest version, unless its reference is already logged.
SELECT order_id, so_name, channel_ref, write_date FROM (
    SELECT order_id, so_name, channel_ref, write_date,
           row_number() OVER (PARTITION BY order_id ORDER BY write_date) AS rn FROM sales_orders
) s
WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM ledger l WHERE l.marketplace_reference = s.channel_ref
      AND trim(l.marketplace_reference) NOT IN ('', 'False', 'NULL', 'None', 'null'))
