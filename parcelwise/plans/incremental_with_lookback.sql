-- Current versions changed since the mark 2024-05-10 minus 20 days.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
)
SELECT order_id, so_name, state, tracking_ref, write_date FROM cur
WHERE write_date >= TIMESTAMPTZ '2024-05-10 00:00:00+00' - INTERVAL 20 DAY
