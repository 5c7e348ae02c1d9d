-- What earlier open orders leave of each product that an open order needs.
WITH mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1 AND status NOT IN ('cancelled', 'shipped', 'delivered')
), lines AS (
    SELECT id AS order_id, date_created, coalesce(it.item.seller_sku, it.item.seller_custom_field) AS sku,
           coalesce(it.quantity, 0) AS quantity
    FROM (SELECT id, date_created, unnest(order_items) AS it FROM mpl)
    WHERE it.item.logistic_type IS DISTINCT FROM 'fulfillment'
), prod AS (
    SELECT * FROM products WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_id) = 1
), needed AS (
    SELECT order_id, date_created, product_id, quantity FROM lines LEFT JOIN prod USING (sku)
    WHERE NOT coalesce(contains(prod.sku, 'COMBO'), false)
    UNION ALL
    SELECT order_id, date_created, part.product_id, quantity * coalesce(part.quantity, 0)
    FROM (SELECT order_id, date_created, quantity, unnest(kit_components) AS part FROM lines JOIN prod USING (sku) WHERE contains(sku, 'COMBO'))
), stock AS (
    SELECT product_id, coalesce(CASE WHEN contains(sku, 'COMBO') THEN stock_real - stock_reserved
        WHEN regexp_matches(lower(category), 'urrea|lock|surtek') THEN stock_real + stock_supplier - stock_reserved
        ELSE stock_real - stock_reserved - 1 END, 0) AS stock
    FROM products
), per_order AS (
    SELECT order_id, date_created, stock.product_id, CAST(sum(quantity) AS BIGINT) AS needed, any_value(stock) AS stock
    FROM needed LEFT JOIN stock USING (product_id) GROUP BY ALL
), turns AS (
    SELECT *, CAST(stock - coalesce(sum(needed) OVER (PARTITION BY product_id ORDER BY date_created, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS left_before FROM per_order
), judged AS (
    SELECT *, product_id IS NOT NULL AND needed <= left_before AS covered FROM turns
)
SELECT order_id, product_id, needed, left_before, covered, complete
FROM (SELECT *, bool_and(covered) OVER (PARTITION BY order_id) AS complete FROM judged) WHERE product_id IS NOT NULL
