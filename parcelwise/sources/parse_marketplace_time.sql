-- Wall-clock creation time of each fetched order.
SELECT id AS order_id, date_created, TRY_CAST(replace(substr(date_created, 1, 19), 'T', ' ') AS TIMESTAMP) AS created_local
FROM marketplace_orders
