-- Deferred entries whose ERP order changed in the 60 days before 2024-05-15 21:00 UTC.
WITH deferred AS (
    SELECT * FROM ledger
    WHERE trim(status) = 'not_for_today' AND trim(ml_status) = 'Próximos días'
      AND erp_updated_at >= TIMESTAMPTZ '2024-05-15 21:00:00+00' - INTERVAL 60 DAY
)
SELECT id, order_id, marketplace_reference, pack_id, erp_updated_at FROM deferred
