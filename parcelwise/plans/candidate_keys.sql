-- Distinct panel keys of eligible orders: references first, then cart ids.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), eligible AS (
    SELECT order_id, so_name, channel_ref,
           CASE WHEN trim(pack_id) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE pack_id END AS pack_id,
           seller_id, tracking_ref, write_date
    FROM cur
    WHERE lower(trim(team)) = 'team_mercadolibre'
      AND (contains(lower(tracking_ref), 'colecta') OR contains(lower(tracking_ref), 'flex')
           OR contains(lower(tracking_ref), 'drop off'))
      AND NOT contains(tracking_ref, ' / ')
      AND write_date >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
      AND state = 'done' AND effective_date IS NULL
), k AS (
    SELECT channel_ref AS ref, 0 AS r FROM eligible
    UNION ALL SELECT pack_id, 1 FROM eligible
)
SELECT ref, CASE WHEN min(r) = 0 THEN 'order' ELSE 'pack' END AS kind FROM k
WHERE ref IS NOT NULL AND trim(ref) NOT IN ('', 'False', 'NULL', 'None')
GROUP BY ref
