-- Warehouse, state and comment per order under the override rules.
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
), flags AS (
    SELECT r.*, (coalesce(r.quantity <= (CASE WHEN contains(r.sku, 'COMBO') THEN r.stock_real - r.stock_reserved
     WHEN contains(lower(r.category), 'urrea') OR contains(lower(r.category), 'lock') OR contains(lower(r.category), 'surtek')
          THEN r.stock_real + r.stock_supplier - r.stock_reserved
     ELSE r.stock_real - r.stock_reserved - 1 END) AND s.tracking_number IS NOT NULL, false)
                 OR coalesce(r.logistic_type = 'fulfillment', false)) AS ok
    FROM resolved r LEFT JOIN shipments s ON s.shipping_id = r.shipping_id
), rolled AS (
    SELECT order_id, bool_and(ok) AS auto_confirm, arg_max_null(logistic_type, position) AS logistic_type,
           bool_or(coalesce(contains(sku, 'COMBO'), false)) AS is_kit, CAST(count(*) AS INTEGER) AS n_lines
    FROM flags GROUP BY order_id
)
SELECT order_id,
       CASE WHEN logistic_type = 'fulfillment' THEN 'FULL' ELSE 'WH' END AS warehouse,
       CASE WHEN auto_confirm THEN 'sale' WHEN is_kit THEN 'draft'
            WHEN logistic_type = 'fulfillment' THEN 'sale' ELSE 'draft' END AS state,
       NOT coalesce(logistic_type = 'fulfillment', false) AS label_link,
       CASE WHEN auto_confirm THEN 'AUTOCONFIRMADO' END AS comment
FROM rolled
