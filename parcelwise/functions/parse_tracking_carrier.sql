-- 'tracking|carrier' split into trimmed parts.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
)
SELECT order_id, trim(string_split(tracking_ref, '|')[1]) AS tracking,
       coalesce(nullif(trim(string_split(tracking_ref, '|')[2]), ''), 'DEFINED') AS carrier_code
FROM cur WHERE tracking_ref IS NOT NULL
