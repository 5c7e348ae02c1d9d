-- Audit message with local time (UTC-6) per obtained label.
SELECT id AS ledger_id, order_id,
       strftime(timezone('UTC', updated_at) - INTERVAL 6 HOUR, '%Y-%m-%d %H:%M:%S')
       || '. Se insertó la guía de MercadoLibre para la orden ' || so_name || '.' AS body
FROM ledger WHERE trim(status) = 'guide_obtained'
