-- Marketplace status, fulfilment and shipment tracking per current order.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
)
SELECT c.order_id, m.status AS mp_status, coalesce(m.feedback.sale.fulfilled, false) AS fulfilled,
       m.shipping.id AS shipping_id, s.status AS shipment_status, coalesce(s.tracking_number, '') AS tracking
FROM cur c LEFT JOIN mpl m ON CAST(m.id AS VARCHAR) = c.channel_ref
LEFT JOIN shipments s ON s.shipping_id = m.shipping.id
