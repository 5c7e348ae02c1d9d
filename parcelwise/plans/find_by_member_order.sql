-- Sales order listing each marketplace order id, smallest order id first.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), mem AS (
    SELECT DISTINCT order_id, so_name, state, TRY_CAST(trim(x) AS BIGINT) AS member
    FROM (SELECT order_id, so_name, state,
                 unnest(string_split(CASE WHEN contains(channel_ref, ':')
                                          THEN substr(channel_ref, strpos(channel_ref, ':') + 1) ELSE channel_ref END, ',')) AS x
          FROM cur)
    WHERE trim(x) <> '' AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL
)
SELECT i.id AS mp_order_id, arg_min(m.order_id, m.order_id) AS order_id, arg_min(m.so_name, m.order_id) AS so_name
FROM (SELECT DISTINCT id FROM marketplace_orders) i JOIN mem m ON m.member = i.id
GROUP BY i.id
