-- Labels per order: commas in the guide plus one.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
)
SELECT order_id, CAST(coalesce(length(CASE WHEN trim(tracking_ref) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE tracking_ref END) - length(replace(CASE WHEN trim(tracking_ref) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE tracking_ref END, ',', '')) + 1, 1) AS INTEGER) AS n_labels
FROM cur
