-- Payment totals per order: carts sum all payments, single orders keep the last one.
WITH mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
)
SELECT id AS order_id,
       CAST(CASE WHEN pack_id IS NOT NULL THEN coalesce(list_sum([coalesce(p.shipping_cost, 0) FOR p IN payments]), 0)
                 ELSE coalesce(payments[-1].shipping_cost, 0) END AS DECIMAL(18,2)) AS shipping_cost,
       CAST(CASE WHEN pack_id IS NOT NULL THEN coalesce(list_sum([coalesce(p.total_paid_amount, 0) FOR p IN payments]), 0)
                 ELSE coalesce(payments[-1].total_paid_amount, 0) END AS DECIMAL(18,2)) AS total_paid,
       CAST(CASE WHEN pack_id IS NOT NULL THEN coalesce(list_sum([coalesce(p.transaction_amount, 0) FOR p IN payments]), 0)
                 ELSE coalesce(payments[-1].transaction_amount, 0) END AS DECIMAL(18,2)) AS transaction_amount,
       CAST(CASE WHEN pack_id IS NOT NULL THEN 0 ELSE 17.5 END AS DECIMAL(18,2)) AS fee,
       payments[-1].payment_type AS payment_type, payments[-1].status_detail AS status_detail
FROM mpl
