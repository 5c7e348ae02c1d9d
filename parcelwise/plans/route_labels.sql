-- Ordered label-route rules.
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
), cases AS (SELECT marketplace AS m, carrier AS c, min(label_case) AS label_case FROM label_rules WHERE kind = 'case' GROUP BY 1, 2),
types AS (SELECT carrier AS c, min(label_type) AS label_type FROM label_rules WHERE kind = 'type' GROUP BY 1),
look AS (
    SELECT inf.*, cases.label_case, types.label_type,
           CASE WHEN cases.label_case IS NOT NULL THEN inf.carrier WHEN types.label_type IS NOT NULL THEN types.label_type
                ELSE 'NO ENCONTRADO' END AS display
    FROM inf LEFT JOIN cases ON cases.m = inf.marketplace AND cases.c = inf.carrier
    LEFT JOIN types ON types.c = inf.carrier
), r AS (
    SELECT l.*, coalesce(lower(c.team) = 'team_mercadolibre', false) AS mp, CASE WHEN trim(c.tracking_ref) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE c.tracking_ref END AS g0
    FROM look l JOIN cur c USING (order_id)
), r2 AS (SELECT *, CASE WHEN mp AND g0 IS NULL THEN 'colecta' ELSE g0 END AS g FROM r)
SELECT order_id,
       CASE WHEN g IS NULL AND carrier IS NULL AND NOT mp THEN 'no_guide'
            WHEN label_type IS NOT NULL AND NOT mp THEN 'carrier'
            WHEN g IS NULL THEN 'incomplete'
            WHEN mp AND lower(g) NOT IN ('colecta', 'flex', 'drop off') AND label_type IS DISTINCT FROM 'PaquetExpress' THEN 'carrier'
            WHEN contains(lower(g), 'fedex') OR coalesce(label_case BETWEEN 6 AND 18, false) THEN 'carrier'
            WHEN mp THEN 'marketplace'
            ELSE 'unroutable' END AS route
FROM r2
