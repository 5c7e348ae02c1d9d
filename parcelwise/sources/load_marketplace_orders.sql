-- Latest fetch of each order flattened to its lines.
WITH mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
)
SELECT m.id AS order_id, CAST(u.pos AS INTEGER) AS position, m.pack_id, m.seller.id AS seller_id, m.status AS order_status,
       m.shipping.id AS shipping_id, coalesce(m.feedback.sale.fulfilled, false) AS fulfilled,
       TRY_CAST(replace(substr(m.date_created, 1, 19), 'T', ' ') AS TIMESTAMP) AS created_local,
       u.it.item.id AS listing_id, coalesce(u.it.item.seller_sku, u.it.item.seller_custom_field) AS sku,
       u.it.item.title AS title, u.it.quantity AS quantity, u.it.unit_price AS unit_price,
       u.it.item.logistic_type AS logistic_type
FROM mpl m, LATERAL (SELECT unnest(m.order_items) AS it, generate_subscripts(m.order_items, 1) AS pos) u
