-- SKU of every fetched order line.
SELECT m.id AS order_id, CAST(u.pos AS INTEGER) AS position,
       coalesce(u.it.item.seller_sku, u.it.item.seller_custom_field) AS sku
FROM marketplace_orders m, LATERAL (SELECT unnest(m.order_items) AS it, generate_subscripts(m.order_items, 1) AS pos) u
