-- Latest statuses of 2024-05-15 flagged due for a run at 14:00 local (cut-off reached).
WITH latest AS (
    SELECT txn_id, snapshot_id, status_name, sub_status_name, card_name, inserted_at FROM (
        SELECT trim(txn_id) AS txn_id, snapshot_id, status_name, sub_status_name, card_name, inserted_at,
               row_number() OVER (PARTITION BY trim(txn_id) ORDER BY inserted_at DESC, snapshot_id DESC) AS rn
        FROM status_snapshots
        WHERE inserted_at >= TIMESTAMPTZ '2024-05-15 06:00:00+00' AND inserted_at < TIMESTAMPTZ '2024-05-16 06:00:00+00'
          AND trim(status_name) IN ('Envíos de hoy', 'Próximos días')
    ) WHERE rn = 1
)
SELECT txn_id, status_name, card_name,
       (trim(status_name) = 'Envíos de hoy' OR coalesce(contains(card_name, 'Mañana'), false)) AS due,
       CASE WHEN coalesce(contains(card_name, 'Mañana'), false) THEN 'Mañana' END AS keyword
FROM latest
