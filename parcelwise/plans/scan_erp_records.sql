-- Exported versions of done orders, with the team and warehouse they link to.
SELECT record_id, CAST(b ->> '$.id' AS BIGINT) AS id, b ->> '$.name' AS name,
       CASE WHEN json_type(b, '$.carrier_tracking_ref') = 'VARCHAR' THEN b ->> '$.carrier_tracking_ref' END AS tracking_ref,
       CAST((b ->> '$.write_date') || '+00' AS TIMESTAMPTZ) AS write_date,
       CAST(b ->> '$.team_id[0]' AS BIGINT) AS team_id, b ->> '$.team_id[1]' AS team_name,
       CAST(b ->> '$.warehouse_id[0]' AS BIGINT) AS warehouse_id, b ->> '$.warehouse_id[1]' AS warehouse_name
FROM (SELECT record_id, kind, CASE WHEN json_valid(body) THEN body END AS b FROM erp_records)
WHERE kind = 'order' AND b ->> '$.state' = 'done'
