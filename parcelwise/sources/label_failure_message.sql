-- Reason of the last failure in JSON answers.
WITH j AS (
    SELECT response_id, shipping_id, try(json(decode(body))) AS doc FROM label_responses WHERE body IS NOT NULL
), f AS (
    SELECT response_id, shipping_id, doc FROM j
    WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.failed_shipments') = 'ARRAY'
)
SELECT response_id, shipping_id,
       coalesce(json_extract_string(doc, '$.failed_shipments[' || (CAST(json_array_length(doc, '$.failed_shipments') AS BIGINT) - 1) || '].message'),
                'Motivo desconocido') AS reason,
       'Advertencia: ' || coalesce(json_extract_string(doc, '$.failed_shipments[' || (CAST(json_array_length(doc, '$.failed_shipments') AS BIGINT) - 1) || '].message'),
                'Motivo desconocido') AS warning
FROM f
