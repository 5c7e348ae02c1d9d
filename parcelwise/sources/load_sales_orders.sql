-- Current order table: newest version per order, sentinels as NULL, quarantined names dropped.
WITH n AS (
    SELECT order_id,
           CASE WHEN trim(so_name) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE so_name END AS so_name,
           CASE WHEN trim(channel_ref) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE channel_ref END AS channel_ref,
           CASE WHEN trim(pack_id) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE pack_id END AS pack_id,
           CASE WHEN trim(seller_id) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE seller_id END AS seller_id,
           CASE WHEN trim(team) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE team END AS team,
           CASE WHEN trim(tracking_ref) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE tracking_ref END AS tracking_ref,
           CASE WHEN trim(carrier) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE carrier END AS carrier,
           CASE WHEN trim(state) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE state END AS state,
           write_date, effective_date
    FROM sales_orders
), v AS (SELECT order_id, CAST(count(DISTINCT write_date) AS INTEGER) AS versions FROM sales_orders GROUP BY order_id),
newest AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY write_date DESC) AS rn FROM n) WHERE rn = 1
)
SELECT newest.*, v.versions FROM newest JOIN v USING (order_id) WHERE so_name IS NOT NULL
