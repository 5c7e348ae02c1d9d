-- Tracking text with the handled marker for orders whose label was obtained.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
)
SELECT order_id,
       CASE WHEN contains(tracking_ref, ' / ') THEN tracking_ref
            ELSE coalesce(tracking_ref, '') || ' / ' || so_name END AS new_tracking
FROM cur WHERE order_id IN (SELECT order_id FROM ledger WHERE trim(status) = 'guide_obtained')
