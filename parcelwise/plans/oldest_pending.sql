-- First 100 retry entries by id.
WITH rq AS (
    SELECT l.* FROM ledger l
    WHERE trim(l.status) = 'pending' AND NOT coalesce(l.processed, false)
      AND nullif(trim(l.marketplace_reference), '') IS NOT NULL
      AND nullif(trim(l.seller_id), '') IS NOT NULL AND nullif(trim(l.tracking_ref), '') IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM ledger b WHERE b.order_id = l.order_id AND b.so_name = l.so_name
            AND trim(b.status) IN ('picked_up', 'shipped', 'delivered', 'guide_obtained', 'not_for_today', 'cancelled'))
)
SELECT id, order_id, rank FROM (SELECT id, order_id, row_number() OVER (ORDER BY id) AS rank FROM rq) WHERE rank <= 100
