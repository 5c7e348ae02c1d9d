-- Local order date as printed on outbound labels.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
)
SELECT order_id,
       strftime(timezone('UTC', create_date) - INTERVAL 6 HOUR, '%d') || '/' ||
       ['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'][month(timezone('UTC', create_date) - INTERVAL 6 HOUR)]
       || '/' || strftime(timezone('UTC', create_date) - INTERVAL 6 HOUR, '%Y') AS label_date
FROM cur
