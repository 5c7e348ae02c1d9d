-- Marketplace name from the sales team.
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM sales_orders
    ) WHERE rn = 1
)
SELECT order_id, coalesce(string_split(lower(team), '_')[2], lower(team)) AS marketplace FROM cur
