-- Distinct ships-today tuples strictly between 2024-05-15 06:00 and 2024-05-16 06:00 UTC.
SELECT DISTINCT txn_id, status_name, card_name, inserted_at FROM status_snapshots
WHERE inserted_at > TIMESTAMPTZ '2024-05-15 06:00:00+00' AND inserted_at < TIMESTAMPTZ '2024-05-16 06:00:00+00'
  AND status_name = 'Envíos de hoy'
