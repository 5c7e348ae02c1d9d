-- Every exported order version, sentinel text as NULL.
SELECT order_id,
       CASE WHEN trim(so_name) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE so_name END AS so_name,
       CASE WHEN trim(channel_ref) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE channel_ref END AS channel_ref,
       CASE WHEN trim(pack_id) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE pack_id END AS pack_id,
       CASE WHEN trim(seller_id) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE seller_id END AS seller_id,
       CASE WHEN trim(team) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE team END AS team,
       CASE WHEN trim(tracking_ref) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE tracking_ref END AS tracking_ref,
       CASE WHEN trim(carrier) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE carrier END AS carrier,
       CASE WHEN trim(channel) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE channel END AS channel,
       CASE WHEN trim(warehouse) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE warehouse END AS warehouse,
       CASE WHEN trim(state) IN ('', 'False', 'NULL', 'None') THEN NULL ELSE state END AS state,
       write_date
FROM sales_orders
