-- Carrier text and carrier id per order.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), codes AS (
    SELECT carrier AS code, min(ref_id) AS carrier_id FROM label_rules WHERE kind = 'carrier' AND carrier <> 'DEFINED' GROUP BY 1
)
SELECT c.order_id, CASE WHEN contains(c.tracking_ref, 'Flex') THEN 'Logistica interna' ELSE c.carrier END AS new_carrier,
       k.carrier_id
FROM cur c LEFT JOIN codes k
  ON k.code = coalesce(nullif(trim(string_split(c.tracking_ref, '|')[2]), ''), 'DEFINED')
