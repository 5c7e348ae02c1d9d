-- Seller account per current order; unknown sellers rejected.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), acc AS (
    SELECT seller.id AS account, min(seller.nickname) AS nickname FROM marketplace_orders
    WHERE seller.id IS NOT NULL GROUP BY seller.id
)
SELECT c.order_id, c.seller_id, a.account, a.nickname, a.account IS NULL AS rejected
FROM cur c LEFT JOIN acc a ON CAST(a.account AS VARCHAR) = trim(c.seller_id)
