-- What the import does about each order that notifications bring in.
WITH readable AS (
    SELECT answer_id, kind, received_at, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS body
    FROM marketplace_answers WHERE http_status = 200 AND json_valid(body)
), answered AS (
    SELECT answer_id, received_at, unnest(CAST(body->'$.results' AS JSON[])) AS o FROM readable WHERE kind = 'search'
    UNION ALL
    SELECT answer_id, received_at, unnest(json_extract(body, '$[*][*].body')) FROM readable WHERE kind = 'multiget'
), mp AS (
    SELECT CAST(o->>'id' AS BIGINT) AS id, CAST(o->>'pack_id' AS BIGINT) AS pack_id, o->>'status' AS status,
           CAST(o->>'$.shipping.id' AS BIGINT) AS shipping_id, CAST(o->'$.order_items' AS JSON[]) AS items
    FROM answered WHERE o->>'id' IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o->>'id' ORDER BY received_at DESC, answer_id DESC) = 1
), ships AS (
    SELECT CAST(body->>'id' AS BIGINT) AS shipping_id, body->>'tracking_method' AS tm, body->>'tracking_number' AS tn,
           CAST(json_extract_string(body, '$.shipping_items[*].order_id') AS BIGINT[]) AS members
    FROM readable WHERE kind = 'shipment'
    QUALIFY row_number() OVER (PARTITION BY body->>'id' ORDER BY received_at DESC, answer_id DESC) = 1
), named AS (
    SELECT DISTINCT CAST(trim(order_id) AS BIGINT) AS id FROM incoming_notifications WHERE regexp_full_match(trim(order_id), '[0-9]+')
), brought AS (
    SELECT id FROM named
    UNION
    SELECT unnest(s.members) FROM named JOIN mp USING (id) JOIN ships s USING (shipping_id) WHERE mp.pack_id IS NOT NULL
), lines AS (
    SELECT id, coalesce(it->>'$.item.seller_sku', it->>'$.item.seller_custom_field') AS sku,
           CAST(it->>'quantity' AS INTEGER) * CAST(it->>'unit_price' AS DECIMAL(18, 2)) AS amount
    FROM (SELECT id, unnest(items) AS it FROM mp)
), per_order AS (
    SELECT id, bool_and(coalesce(sku IN (SELECT sku FROM products WHERE sku IS NOT NULL), false)) AS matched, sum(amount) AS amount
    FROM lines GROUP BY id
), cur AS (
    SELECT channel_ref FROM sales_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) = 1
), known AS (
    SELECT DISTINCT TRY_CAST(trim(unnest(string_split(regexp_replace(channel_ref, '^[^:]*:', ''), ','))) AS BIGINT) AS id FROM cur
), decided AS (
    SELECT b.id, mp.pack_id, p.amount, tm, tn,
           CASE WHEN mp.id IS NULL OR NOT coalesce(matched, true) THEN 'rejected'
                WHEN k.id IS NULL THEN 'create'
                WHEN status IS DISTINCT FROM 'cancelled' AND tm <> '' AND tn <> '' THEN 'update_tracking' ELSE 'none' END AS action
    FROM brought b LEFT JOIN mp USING (id) LEFT JOIN per_order p USING (id) LEFT JOIN known k USING (id) LEFT JOIN ships USING (shipping_id)
), ranked AS (
    SELECT id, coalesce(pack_id, -id) AS cart, (row_number() OVER (PARTITION BY coalesce(pack_id, -id) ORDER BY id) - 1) // 10 AS chunk
    FROM decided WHERE action = 'create'
), refs AS (
    SELECT unnest(list(id)) AS id,
           CASE WHEN count(*) > 1 THEN 'pack:' || string_agg(CAST(id AS VARCHAR), ',' ORDER BY id) ELSE CAST(min(id) AS VARCHAR) END AS reference
    FROM ranked GROUP BY cart, chunk
)
SELECT d.id AS mp_order_id, action, CASE WHEN action = 'update_tracking' THEN tm || '/' || tn END AS tracking, reference,
       CASE WHEN action <> 'rejected' THEN CAST(amount AS DECIMAL(18, 2)) END AS amount
FROM decided d LEFT JOIN refs USING (id)
