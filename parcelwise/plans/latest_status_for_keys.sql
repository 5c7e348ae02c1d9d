-- Newest snapshot of all history for deferred ledger references.
WITH alllatest AS (
    SELECT * FROM (
        SELECT trim(txn_id) AS txn, snapshot_id, status_name, card_name, inserted_at,
               row_number() OVER (PARTITION BY trim(txn_id) ORDER BY inserted_at DESC, snapshot_id DESC) AS rn
        FROM status_snapshots
    ) WHERE rn = 1
), keys AS (
    SELECT DISTINCT marketplace_reference AS k FROM ledger
    WHERE trim(status) = 'not_for_today' AND marketplace_reference IS NOT NULL
)
SELECT txn AS txn_id, snapshot_id, status_name, card_name, inserted_at FROM alllatest WHERE txn IN (SELECT k FROM keys)
