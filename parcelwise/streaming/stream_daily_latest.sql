-- Newest snapshot per trimmed transaction and local day, any status.
SELECT txn_id, local_day, snapshot_id, status_name, card_name, inserted_at FROM (
    SELECT trim(txn_id) AS txn_id, CAST(timezone('UTC', inserted_at) - INTERVAL 6 HOUR AS DATE) AS local_day,
           snapshot_id, status_name, card_name, inserted_at,
           row_number() OVER (PARTITION BY trim(txn_id), CAST(timezone('UTC', inserted_at) - INTERVAL 6 HOUR AS DATE)
                              ORDER BY inserted_at DESC, snapshot_id DESC) AS rn
    FROM status_snapshots
) WHERE rn = 1
