-- Shipment members, one row per shipment and distinct order.
WITH d AS (SELECT shipping_id, list_distinct(order_ids) AS ids FROM shipments)
SELECT shipping_id, unnest(ids) AS order_id, CAST(len(ids) AS INTEGER) AS n_members FROM d
