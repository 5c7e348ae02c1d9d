-- Per marketplace reference, the current order with the smallest id.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY channel_ref ORDER BY order_id) AS rn FROM cur WHERE channel_ref IS NOT NULL
)
SELECT channel_ref, order_id, so_name, state FROM firsts WHERE rn = 1
