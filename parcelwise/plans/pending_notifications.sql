-- Notifications not yet processed.
SELECT notification_id, request_id, position, seller_id, cart_id, order_id FROM notifications
WHERE status_order IS NULL OR status_order = ''
