-- 'method/number' per shipment.
SELECT shipping_id, coalesce(tracking_method, '') || '/' || coalesce(tracking_number, '') AS tracking FROM shipments
