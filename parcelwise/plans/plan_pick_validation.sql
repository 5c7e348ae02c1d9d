-- Validation steps still to run per origin.
WITH k AS (
    SELECT origin, picking_id, state,
           CASE WHEN contains(name, '/VALPICK/') THEN 'VALPICK' WHEN contains(name, '/PICK/') THEN 'PICK' END AS kind
    FROM pickings WHERE origin IS NOT NULL
), f AS (
    SELECT origin, kind, arg_min(picking_id, picking_id) AS picking_id, arg_min(state, picking_id) AS state
    FROM k WHERE kind IS NOT NULL GROUP BY origin, kind
), v AS (SELECT * FROM f WHERE kind = 'VALPICK' AND state <> 'done'),
p AS (SELECT * FROM f WHERE kind = 'PICK')
SELECT v.origin, 1 AS step, 'PICK' AS kind, p.picking_id FROM v JOIN p USING (origin) WHERE p.state NOT IN ('done', 'cancel')
UNION ALL
SELECT v.origin, 2, 'VALPICK', v.picking_id FROM v JOIN p USING (origin) WHERE p.state NOT IN ('done', 'cancel')
UNION ALL
SELECT v.origin, 1, 'VALPICK', v.picking_id FROM v LEFT JOIN p USING (origin)
WHERE p.picking_id IS NULL OR p.state IN ('done', 'cancel')
