-- Carrier inferred from the guide for orders without one.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
), g AS (
    SELECT order_id, team, CASE WHEN trim(carrier) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE carrier END AS c0, CASE WHEN trim(tracking_ref) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE tracking_ref END AS guide0 FROM cur
), p AS (
    SELECT *, lower(guide0) AS low,
           CASE WHEN strpos(lower(guide0), '::') > 0 THEN split_part(lower(guide0), '::', 1) ELSE lower(guide0) END AS pre,
           CASE WHEN strpos(lower(guide0), '::') > 0 THEN substr(lower(guide0), strpos(lower(guide0), '::') + 2) END AS rest
    FROM g
), i AS (
    SELECT *, CASE WHEN c0 IS NOT NULL THEN c0
                   WHEN guide0 IS NULL THEN NULL
                   WHEN pre = 'walmart' THEN CASE WHEN rest IS NULL OR rest = '' THEN NULL
                                                  WHEN starts_with(rest, 'y') THEN 'yaltec' ELSE 'colecta' END
                   WHEN pre IN ('amazon', 'coppel') THEN 'colecta'
                   ELSE pre END AS c1
    FROM p
), inf AS (
    SELECT order_id, team, c1 AS carrier,
           CASE WHEN c1 IS NOT NULL THEN coalesce(string_split(lower(team), '_')[2], lower(team)) END AS marketplace,
           CASE WHEN c1 IS NOT NULL THEN guide0 END AS guide, c1 IS NULL AS cleared
    FROM i
)
SELECT order_id, carrier, marketplace, guide, cleared FROM inf
