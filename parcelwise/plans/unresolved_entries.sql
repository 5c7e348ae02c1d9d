-- Audit of ships-today entries updated after 2024-05-10, neither processed nor printed.
SELECT id, order_id, so_name, status, updated_at FROM ledger
WHERE updated_at > TIMESTAMPTZ '2024-05-10 00:00:00+00' AND trim(ml_status) = 'Envíos de hoy'
  AND NOT coalesce(processed, false) AND NOT coalesce(already_printed, false)
