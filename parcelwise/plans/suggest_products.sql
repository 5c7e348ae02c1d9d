-- Listings with an unknown SKU and the product their known lines name most often.
WITH mpl AS (
    SELECT * FROM (
        SELECT id, order_items, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
), items AS (SELECT id AS order_id, unnest(order_items) AS it FROM mpl
), lines AS (
    SELECT order_id, it.item.id AS listing_id, coalesce(it.item.seller_sku, it.item.seller_custom_field) AS sku FROM items
), prod AS (SELECT sku, min(product_id) AS product_id FROM products WHERE sku IS NOT NULL GROUP BY sku
), resolved AS (SELECT l.*, p.product_id FROM lines l LEFT JOIN prod p USING (sku)
), known AS (
    SELECT listing_id, product_id, count(*) AS support, sum(count(*)) OVER (PARTITION BY listing_id) AS matched,
           row_number() OVER (PARTITION BY listing_id ORDER BY count(*) DESC, product_id) AS rn
    FROM resolved WHERE product_id IS NOT NULL AND listing_id IS NOT NULL GROUP BY listing_id, product_id
), missing AS (
    SELECT listing_id, sku, count(*) AS lines, count(DISTINCT order_id) AS orders FROM resolved
    WHERE product_id IS NULL GROUP BY listing_id, sku
)
SELECT m.listing_id, m.sku, m.lines, m.orders, k.product_id, coalesce(k.support, 0) AS support,
       CAST(coalesce(k.matched, 0) AS BIGINT) AS matched
FROM missing m LEFT JOIN known k ON k.listing_id = m.listing_id AND k.rn = 1
