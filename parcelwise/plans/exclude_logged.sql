-- Eligible orders unknown to the ledger under their reference and cart id.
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
), refs AS (
    SELECT DISTINCT marketplace_reference AS ref FROM ledger
    WHERE marketplace_reference IS NOT NULL AND trim(marketplace_reference) NOT IN ('', 'False', 'NULL', 'None', 'null')
)
SELECT order_id, channel_ref, pack_id FROM eligible e
WHERE NOT EXISTS (SELECT 1 FROM refs r WHERE r.ref = e.channel_ref)
  AND NOT EXISTS (SELECT 1 FROM refs r WHERE r.ref = e.pack_id)
