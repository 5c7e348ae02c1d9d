-- Current orders dated in [2024-04-01, 2024-04-08).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
)
SELECT order_id, so_name, date_order, state FROM cur
WHERE date_order >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND date_order < TIMESTAMPTZ '2024-04-08 00:00:00+00'
