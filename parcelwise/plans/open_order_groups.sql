-- Ledger order groups without a blocking status.
SELECT order_id, so_name, count(*) AS n_rows FROM ledger
GROUP BY order_id, so_name
HAVING count(*) FILTER (WHERE trim(status) IN
    ('picked_up', 'shipped', 'delivered', 'guide_obtained', 'not_for_today', 'cancelled')) = 0
