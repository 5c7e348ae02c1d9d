-- Tax code and ERP payment id of the last payment type.
WITH mpl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM marketplace_orders
    ) WHERE rn = 1
), t AS (SELECT id AS order_id, payments[-1].payment_type AS payment_type FROM mpl)
SELECT order_id, payment_type,
       CASE payment_type WHEN 'credit_card' THEN '04' WHEN 'debit_card' THEN '28' WHEN 'atm' THEN '03'
            WHEN 'ticket' THEN '01' WHEN 'prepaid_card' THEN '06' WHEN 'account_money' THEN '06'
            WHEN 'digital_currency' THEN '06' ELSE '99' END AS tax_code,
       CAST(CASE payment_type WHEN 'credit_card' THEN 4 WHEN 'debit_card' THEN 18 WHEN 'atm' THEN 3
            WHEN 'ticket' THEN 1 WHEN 'prepaid_card' THEN 6 WHEN 'account_money' THEN 6
            WHEN 'digital_currency' THEN 6 ELSE 21 END AS INTEGER) AS method_id
FROM t
