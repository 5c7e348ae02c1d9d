-- Stock each single-line order sees after earlier orders of the product reserved theirs.
WITH mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
), prod AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sku ORDER BY product_id) AS rn FROM products WHERE sku IS NOT NULL
    ) WHERE rn = 1
), q AS (
    SELECT m.id AS order_id, m.date_created, p.*, m.order_items[1].quantity AS quantity
    FROM mpl m JOIN prod p
      ON p.sku = coalesce(m.order_items[1].item.seller_sku, m.order_items[1].item.seller_custom_field)
    WHERE len(m.order_items) = 1 AND NOT contains(p.sku, 'COMBO')
      AND m.order_items[1].item.logistic_type IS DISTINCT FROM 'fulfillment'
), r AS (
    SELECT *, stock_reserved + coalesce(sum(quantity) OVER (PARTITION BY product_id ORDER BY date_created, order_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reserved_before
    FROM q
)
SELECT order_id, product_id, quantity, CAST(reserved_before AS BIGINT) AS reserved_before,
       CAST(CASE WHEN contains(sku, 'COMBO') THEN stock_real - reserved_before
     WHEN contains(lower(category), 'urrea') OR contains(lower(category), 'lock') OR contains(lower(category), 'surtek')
          THEN stock_real + stock_supplier - reserved_before
     ELSE stock_real - reserved_before - 1 END AS BIGINT) AS available
FROM r
