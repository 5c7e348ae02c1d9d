-- Cart members split into chunks of ten.
WITH mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
), pend AS (SELECT * FROM notifications WHERE status_order IS NULL OR status_order = ''), members AS (
    SELECT DISTINCT seller_id, cart, member_order FROM (
        SELECT n.seller_id, n.cart_id AS cart,
               unnest(CASE WHEN s.shipping_id IS NOT NULL THEN s.order_ids ELSE [TRY_CAST(n.order_id AS BIGINT)] END) AS member_order
        FROM pend n
        LEFT JOIN mpl m ON CAST(m.id AS VARCHAR) = n.order_id
        LEFT JOIN shipments s ON s.shipping_id = m.shipping.id
        WHERE n.cart_id IS NOT NULL AND length(n.cart_id) > 10
        UNION ALL
        SELECT seller_id, order_id AS cart, TRY_CAST(order_id AS BIGINT) FROM pend
        WHERE NOT (cart_id IS NOT NULL AND length(cart_id) > 10)
    ) WHERE member_order IS NOT NULL
)
SELECT seller_id, cart, member_order,
       CAST(floor((row_number() OVER (PARTITION BY seller_id, cart ORDER BY member_order) - 1) / 10) AS INTEGER) AS chunk
FROM members
