-- The first open step of each open marketplace order, and its age in local calendar days.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1 AND lower(trim(team)) = 'team_mercadolibre' AND state NOT IN ('cancel', 'draft')
        AND effective_date IS NULL AND date_order <= TIMESTAMPTZ '2024-05-15 21:00:00+00'
), mp AS (
    SELECT CAST(m.id AS VARCHAR) AS ref, arg_max(m.status, fetched_at) AS status, arg_max(m.shipping.id, fetched_at) AS ship
    FROM marketplace_orders m GROUP BY m.id
), outbound AS (
    SELECT origin, arg_min(state, picking_id) AS state, arg_min(coalesce(attachment_count, 0), picking_id) AS files
    FROM pickings WHERE contains(name, 'OUT') AND state IN ('assigned', 'confirmed', 'done') GROUP BY origin
), unpicked AS (
    SELECT origin FROM pickings WHERE contains(name, '/VALPICK/') GROUP BY origin HAVING arg_min(state, picking_id) <> 'done'
)
SELECT c.order_id, c.so_name,
       CASE WHEN mp.status = 'cancelled' THEN 'stop' WHEN s.status IN ('shipped', 'delivered') THEN 'closing'
            WHEN o.origin IS NULL THEN 'transfer' WHEN o.state <> 'done' AND o.files <= 0 THEN 'label'
            WHEN u.origin IS NOT NULL THEN 'picking' WHEN NOT coalesce(c.label_printed, false) THEN 'printing'
            ELSE 'carrier' END AS waits_for,
       CAST(date_diff('day', CAST((c.date_order AT TIME ZONE 'UTC') - INTERVAL 6 HOUR AS DATE), DATE '2024-05-15') AS INTEGER) AS days
FROM cur c LEFT JOIN mp ON mp.ref = c.channel_ref LEFT JOIN shipments s ON s.shipping_id = mp.ship
LEFT JOIN outbound o ON o.origin = c.so_name LEFT JOIN unpicked u ON u.origin = c.so_name
