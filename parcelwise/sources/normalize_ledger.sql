-- Ledger with sentinel text as NULL and trimmed status words.
SELECT id, order_id,
       CASE WHEN trim(marketplace_reference) IN ('', 'False', 'NULL', 'None', 'null') THEN NULL ELSE marketplace_reference END AS marketplace_reference,
       CASE WHEN trim(seller_id) IN ('', 'False', 'NULL', 'None', 'null') THEN NULL ELSE seller_id END AS seller_id,
       CASE WHEN trim(ml_status) IN ('', 'False', 'NULL', 'None', 'null') THEN NULL ELSE trim(ml_status) END AS ml_status,
       CASE WHEN trim(card_name) IN ('', 'False', 'NULL', 'None', 'null') THEN NULL ELSE card_name END AS card_name,
       CASE WHEN trim(tracking_ref) IN ('', 'False', 'NULL', 'None', 'null') THEN NULL ELSE tracking_ref END AS tracking_ref,
       CASE WHEN trim(status) IN ('', 'False', 'NULL', 'None', 'null') THEN NULL ELSE trim(status) END AS status,
       zpl
FROM ledger
