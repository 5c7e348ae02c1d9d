-- Kit lines replaced by their components.
WITH mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
), lines AS (
    SELECT m.id AS order_id, CAST(u.pos AS INTEGER) AS position, m.shipping.id AS shipping_id,
           u.it.item.id AS listing_id, coalesce(u.it.item.seller_sku, u.it.item.seller_custom_field) AS sku,
           u.it.item.title AS title, u.it.quantity AS quantity, u.it.unit_price AS unit_price,
           u.it.item.logistic_type AS logistic_type
    FROM mpl m, LATERAL (SELECT unnest(m.order_items) AS it, generate_subscripts(m.order_items, 1) AS pos) u
), prod AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sku ORDER BY product_id) AS rn FROM products WHERE sku IS NOT NULL
    ) WHERE rn = 1
), resolved AS (
    SELECT l.*, p.product_id, p.list_price, p.gross_price, p.kit_components, p.category, p.stock_real,
           p.stock_reserved, p.stock_supplier, p.product_id IS NOT NULL AS matched
    FROM lines l LEFT JOIN prod p ON p.sku = l.sku
), kits AS (
    SELECT r.order_id, r.position, CAST(c.pos AS INTEGER) AS component, c.comp.product_id AS product_id,
           p.name, CAST(r.quantity * c.comp.quantity AS INTEGER) AS quantity, p.list_price, p.gross_price,
           c.comp.quantity AS cq, p.product_id IS NOT NULL AS found
    FROM resolved r,
         LATERAL (SELECT unnest(r.kit_components) AS comp, generate_subscripts(r.kit_components, 1) AS pos) c
    LEFT JOIN products p ON p.product_id = c.comp.product_id
    WHERE r.matched AND contains(r.sku, 'COMBO')
)
SELECT order_id, position, component, product_id, name, quantity, list_price FROM kits
