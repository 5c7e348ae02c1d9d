-- Linked records that share kind and name, the one to keep, and the orders that link to each.
WITH r AS (
    SELECT record_id, kind, CASE WHEN json_valid(body) THEN body END AS b FROM erp_records
), dims AS (
    SELECT kind, id, arg_max(name, record_id) AS name FROM (
        SELECT kind, record_id, CAST(b ->> '$.id' AS BIGINT) AS id,
               CASE WHEN json_type(b, '$.name') = 'VARCHAR' THEN lower(trim(b ->> '$.name')) ELSE '' END AS name
        FROM r WHERE b IS NOT NULL AND kind IN ('team', 'user', 'warehouse', 'customer')
    ) GROUP BY kind, id
), dup AS (
    SELECT kind, id, count(*) OVER w AS n,
           CASE WHEN kind = 'customer' THEN max(id) OVER w ELSE min(id) OVER w END AS keep_id
    FROM dims WHERE name <> '' WINDOW w AS (PARTITION BY kind, name)
), orders AS (
    SELECT * FROM (
        SELECT b, row_number() OVER (PARTITION BY b ->> '$.id' ORDER BY b ->> '$.write_date' DESC, record_id DESC) AS rn
        FROM r WHERE b IS NOT NULL AND kind = 'order'
    ) WHERE rn = 1
), links AS (
    SELECT 'team' AS kind, b ->> '$.team_id[0]' AS id FROM orders UNION ALL
    SELECT 'user', b ->> '$.user_id[0]' FROM orders UNION ALL
    SELECT 'warehouse', b ->> '$.warehouse_id[0]' FROM orders UNION ALL
    SELECT 'customer', b ->> '$.partner_id[0]' FROM orders
), linked AS (SELECT kind, CAST(id AS BIGINT) AS id, count(*) AS orders FROM links WHERE id IS NOT NULL GROUP BY ALL)
SELECT d.id, d.kind, d.keep_id, coalesce(l.orders, 0) AS orders
FROM dup d LEFT JOIN linked l ON l.kind = d.kind AND l.id = d.id WHERE d.n > 1
