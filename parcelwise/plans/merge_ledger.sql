-- Ledger after applying the deferred refresh at 2024-05-15 21:00 UTC.
WITH deferred AS (
    SELECT * FROM ledger
    WHERE trim(status) = 'not_for_today' AND trim(ml_status) = 'Próximos días'
      AND erp_updated_at >= TIMESTAMPTZ '2024-05-15 21:00:00+00' - INTERVAL 60 DAY
), alllatest AS (
    SELECT * FROM (
        SELECT trim(txn_id) AS txn, snapshot_id, status_name, card_name, inserted_at,
               row_number() OVER (PARTITION BY trim(txn_id) ORDER BY inserted_at DESC, snapshot_id DESC) AS rn
        FROM status_snapshots
    ) WHERE rn = 1
), refreshed AS (
    SELECT d.id,
           CASE WHEN o.txn IS NOT NULL THEN o.status_name WHEN p.txn IS NOT NULL THEN p.status_name ELSE 'unknown' END AS ml_status,
           CASE WHEN o.txn IS NOT NULL THEN o.card_name WHEN p.txn IS NOT NULL THEN p.card_name END AS card_name
    FROM deferred d
    LEFT JOIN alllatest o ON o.txn = d.marketplace_reference
    LEFT JOIN alllatest p ON p.txn = CASE WHEN trim(d.pack_id) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE d.pack_id END
), upd AS (
    SELECT id, ml_status, card_name,
           CASE WHEN trim(ml_status) = 'Envíos de hoy' OR coalesce(contains(card_name, 'Mañana'), false)
                THEN 'pending' ELSE 'not_for_today' END AS status
    FROM refreshed
)
SELECT l.id, l.order_id,
       CASE WHEN u.id IS NULL THEN l.ml_status ELSE u.ml_status END AS ml_status,
       CASE WHEN u.id IS NULL THEN l.card_name ELSE u.card_name END AS card_name,
       CASE WHEN u.id IS NULL THEN l.status ELSE u.status END AS status,
       CASE WHEN u.id IS NULL THEN l.processed ELSE false END AS processed,
       CASE WHEN u.id IS NULL THEN l.failure_reason END AS failure_reason,
       CASE WHEN u.id IS NULL THEN l.zpl END AS zpl,
       CASE WHEN u.id IS NULL THEN l.already_printed END AS already_printed,
       CASE WHEN u.id IS NULL THEN l.updated_at ELSE TIMESTAMPTZ '2024-05-15 21:00:00+00' END AS updated_at
FROM ledger l LEFT JOIN upd u ON u.id = l.id
