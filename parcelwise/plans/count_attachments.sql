-- Attachments owned by each order, zero included.
SELECT o.order_id, count(a.id) AS n
FROM (SELECT DISTINCT order_id FROM sales_orders) o
LEFT JOIN attachments a ON a.owner_type = 'sale.order' AND a.owner_id = o.order_id
GROUP BY o.order_id
