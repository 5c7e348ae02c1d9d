-- High-water mark after matching: never earlier than the old mark 2024-05-10.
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
), latest AS (
    SELECT txn_id, snapshot_id, status_name, sub_status_name, card_name, inserted_at FROM (
        SELECT trim(txn_id) AS txn_id, snapshot_id, status_name, sub_status_name, card_name, inserted_at,
               row_number() OVER (PARTITION BY trim(txn_id) ORDER BY inserted_at DESC, snapshot_id DESC) AS rn
        FROM status_snapshots
        WHERE inserted_at >= TIMESTAMPTZ '2024-05-15 06:00:00+00' AND inserted_at < TIMESTAMPTZ '2024-05-16 06:00:00+00'
          AND trim(status_name) IN ('Envíos de hoy', 'Próximos días')
    ) WHERE rn = 1
), matched AS (
    SELECT e.*,
           CASE WHEN o.txn_id IS NOT NULL THEN 'order' ELSE 'pack' END AS matched_by,
           CASE WHEN o.txn_id IS NOT NULL THEN o.txn_id ELSE p.txn_id END AS txn_id,
           CASE WHEN o.txn_id IS NOT NULL THEN o.status_name ELSE p.status_name END AS status_name,
           CASE WHEN o.txn_id IS NOT NULL THEN o.card_name ELSE p.card_name END AS card_name,
           CASE WHEN o.txn_id IS NOT NULL THEN o.inserted_at ELSE p.inserted_at END AS inserted_at
    FROM eligible e LEFT JOIN latest o ON o.txn_id = e.channel_ref LEFT JOIN latest p ON p.txn_id = e.pack_id
    WHERE o.txn_id IS NOT NULL OR p.txn_id IS NOT NULL
)
SELECT greatest(TIMESTAMPTZ '2024-05-10 00:00:00+00', coalesce(max(write_date), TIMESTAMPTZ '2024-05-10 00:00:00+00')) AS latest_date
FROM matched
