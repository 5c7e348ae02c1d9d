-- Runs of consecutive notifications sharing seller and cart within each request.
SELECT notification_id, request_id, position,
       CAST(sum(s) OVER (PARTITION BY request_id ORDER BY position, notification_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS run
FROM (
    SELECT *, CASE WHEN lag(notification_id) OVER w IS NULL
                     OR lag(seller_id) OVER w IS DISTINCT FROM seller_id
                     OR lag(cart_id) OVER w IS DISTINCT FROM cart_id THEN 1 ELSE 0 END AS s
    FROM notifications WINDOW w AS (PARTITION BY request_id ORDER BY position, notification_id)
)
