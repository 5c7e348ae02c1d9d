-- Label files older than 30 whole days at 2024-06-01 expire.
SELECT id, CAST(floor(epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00' - created_at) / 86400000000) AS INTEGER) AS age_days,
       floor(epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00' - created_at) / 86400000000) >= 31 AS expired
FROM attachments
