-- New tracking copied to every picking of updated orders.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
), ex AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT order_id, so_name, channel_ref, state,
               row_number() OVER (PARTITION BY channel_ref ORDER BY order_id) AS rn FROM cur WHERE channel_ref IS NOT NULL
    ) WHERE rn = 1
), ups AS (
    SELECT m.id AS mp_order_id, e.order_id, e.so_name,
           CASE WHEN e.order_id IS NULL THEN 'create' WHEN e.state = 'cancel' THEN 'none'
                WHEN s.tracking_method IS NOT NULL AND s.tracking_number IS NOT NULL THEN 'update_tracking'
                ELSE 'none' END AS action,
           s.tracking_method || '/' || s.tracking_number AS tr
    FROM mpl m LEFT JOIN ex e ON e.channel_ref = CAST(m.id AS VARCHAR)
    LEFT JOIN shipments s ON s.shipping_id = m.shipping.id
)
SELECT p.picking_id, u.order_id, u.tr AS tracking_ref
FROM ups u JOIN pickings p ON p.origin = u.so_name WHERE u.action = 'update_tracking'
