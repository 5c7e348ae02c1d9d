-- Products of which open marketplace orders need more than the sellable stock.
WITH mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1 AND status NOT IN ('cancelled', 'shipped', 'delivered')
), lines AS (
    SELECT id AS order_id, coalesce(it.item.seller_sku, it.item.seller_custom_field) AS sku,
           coalesce(it.quantity, 0) AS quantity
    FROM (SELECT id, unnest(order_items) AS it FROM mpl)
    WHERE it.item.logistic_type IS DISTINCT FROM 'fulfillment'
), prod AS (
    SELECT * FROM products WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_id) = 1
), needed AS (
    SELECT order_id, product_id, quantity FROM lines JOIN prod USING (sku) WHERE NOT contains(sku, 'COMBO')
    UNION ALL
    SELECT order_id, part.product_id, quantity * coalesce(part.quantity, 0)
    FROM (SELECT order_id, quantity, unnest(kit_components) AS part FROM lines JOIN prod USING (sku) WHERE contains(sku, 'COMBO'))
), demand AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS demand, count(DISTINCT order_id) AS orders FROM needed GROUP BY 1
), stock AS (
    SELECT product_id, coalesce(CASE WHEN contains(sku, 'COMBO') THEN stock_real - stock_reserved
        WHEN regexp_matches(lower(category), 'urrea|lock|surtek') THEN stock_real + stock_supplier - stock_reserved
        ELSE stock_real - stock_reserved - 1 END, 0) AS available
    FROM products
)
SELECT product_id, demand, available, demand - available AS shortage, orders
FROM demand JOIN stock USING (product_id) WHERE demand > available
