-- One base64 label file per obtained label.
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
)
SELECT l.id AS ledger_id, 'stock.picking' AS owner_type, rp.picking_id AS owner_id, rp.so_name || '.txt' AS name,
       to_base64(encode(l.zpl)) AS content
FROM ledger l JOIN rp ON rp.order_id = l.order_id
WHERE trim(l.status) = 'guide_obtained' AND l.zpl IS NOT NULL AND rp.class <> 'missing'
