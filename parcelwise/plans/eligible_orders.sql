-- Current ERP orders the label run may act on (changed since 2024-05-01).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), eligible AS (
    SELECT order_id, so_name, channel_ref, pack_id, seller_id, tracking_ref, write_date
    FROM cur
    WHERE lower(trim(team)) = 'team_mercadolibre'
      AND (contains(lower(tracking_ref), 'colecta') OR contains(lower(tracking_ref), 'flex')
           OR contains(lower(tracking_ref), 'drop off'))
      AND NOT contains(tracking_ref, ' / ')
      AND write_date >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
      AND state = 'done' AND effective_date IS NULL
)
SELECT order_id, so_name, channel_ref, pack_id, seller_id, tracking_ref, write_date FROM eligible
