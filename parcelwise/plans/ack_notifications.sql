-- Notification queue with results written back to pending rows.
WITH mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
), res AS (
    SELECT CAST(m.id AS VARCHAR) AS oid, m.status, s.tracking_number
    FROM mpl m LEFT JOIN shipments s ON s.shipping_id = m.shipping.id
)
SELECT n.notification_id,
       CASE WHEN (n.status_order IS NULL OR n.status_order = '') AND r.oid IS NOT NULL THEN r.status ELSE n.status_order END AS status_order,
       CASE WHEN (n.status_order IS NULL OR n.status_order = '') AND r.oid IS NOT NULL THEN r.tracking_number END AS tracking
FROM notifications n LEFT JOIN res r ON r.oid = n.order_id
