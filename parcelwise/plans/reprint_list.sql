-- Orders marked as printed without a finished print job, with their newest job, station and printer.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1 AND label_printed
), jobs AS (
    SELECT c.order_id, r.job_id, nullif(r.state, '') AS state, count(*) OVER w AS jobs,
           count(*) FILTER (r.state = 'done') OVER w AS done,
           row_number() OVER (PARTITION BY c.order_id ORDER BY r.created_at DESC NULLS LAST, r.request_id DESC) AS rn
    FROM cur c JOIN print_requests r ON r.job_id IS NOT NULL AND trim(r.title) = c.so_name
    WINDOW w AS (PARTITION BY c.order_id)
), asked AS (
    SELECT c.order_id, r.station, row_number() OVER (PARTITION BY c.order_id ORDER BY r.requested_at DESC, r.request_id DESC) AS rn
    FROM cur c JOIN print_requests r ON upper(trim(r.so_name)) IN (upper(c.so_name), regexp_replace(upper(c.so_name), '^SO', ''))
), printers AS (SELECT station, arg_min(ref_id, rule_id) AS printer_id FROM label_rules WHERE kind = 'printer' GROUP BY station)
SELECT c.order_id, c.so_name, j.jobs, j.job_id, j.state, a.station, p.printer_id
FROM cur c JOIN jobs j ON j.order_id = c.order_id AND j.rn = 1 AND j.done = 0
LEFT JOIN asked a ON a.order_id = c.order_id AND a.rn = 1 LEFT JOIN printers p ON p.station = a.station
