-- Placeholder attachments on pickings of orders being retried.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), cand AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT picking_id, origin, state, attachment_count,
               row_number() OVER (PARTITION BY origin ORDER BY picking_id) AS rn
        FROM pickings WHERE contains(name, 'OUT') AND state IN ('assigned', 'confirmed', 'done')
    ) WHERE rn = 1
), rp AS (
    SELECT c.order_id, c.so_name, p.picking_id, p.state AS picking_state, p.attachment_count,
           CASE WHEN p.picking_id IS NULL THEN 'missing' WHEN p.state = 'done' THEN 'done'
                WHEN p.attachment_count > 0 THEN 'has_attachments' ELSE 'no_attachments' END AS class
    FROM cur c LEFT JOIN cand p ON p.origin = c.so_name
), rq AS (
    SELECT l.* FROM ledger l
    WHERE trim(l.status) = 'pending' AND NOT coalesce(l.processed, false)
      AND nullif(trim(l.marketplace_reference), '') IS NOT NULL
      AND nullif(trim(l.seller_id), '') IS NOT NULL AND nullif(trim(l.tracking_ref), '') IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM ledger b WHERE b.order_id = l.order_id AND b.so_name = l.so_name
            AND trim(b.status) IN ('picked_up', 'shipped', 'delivered', 'guide_obtained', 'not_for_today', 'cancelled'))
)
SELECT a.id, a.owner_id, a.name FROM attachments a
WHERE a.owner_type = 'stock.picking' AND contains(lower(a.name), 'empty')
  AND a.owner_id IN (SELECT picking_id FROM rp WHERE order_id IN (SELECT order_id FROM rq) AND picking_id IS NOT NULL)
