-- UTC bounds of the local day (UTC-6) holding each snapshot.
SELECT snapshot_id, inserted_at, CAST(timezone('UTC', inserted_at) - INTERVAL 6 HOUR AS DATE) AS local_day,
       timezone('UTC', CAST(CAST(timezone('UTC', inserted_at) - INTERVAL 6 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR) AS day_start,
       timezone('UTC', CAST(CAST(timezone('UTC', inserted_at) - INTERVAL 6 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 30 HOUR) AS day_end
FROM status_snapshots
