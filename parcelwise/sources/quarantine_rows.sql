-- Ledger rows a run cannot act on, with the first failing rule.
WITH t AS (
    SELECT id, order_id,
           CASE WHEN marketplace_reference IS NULL OR trim(marketplace_reference) IN ('', 'False', 'NULL', 'None', 'null') THEN 'missing_reference'
                WHEN seller_id IS NULL OR trim(seller_id) IN ('', 'False', 'NULL', 'None', 'null') THEN 'missing_seller'
                WHEN tracking_ref IS NULL OR trim(tracking_ref) IN ('', 'False', 'NULL', 'None', 'null') THEN 'missing_tracking'
                WHEN status IS NULL OR trim(status) IN ('', 'False', 'NULL', 'None', 'null') THEN 'missing_status'
           END AS reason
    FROM ledger
)
SELECT id, order_id, reason FROM t WHERE reason IS NOT NULL
