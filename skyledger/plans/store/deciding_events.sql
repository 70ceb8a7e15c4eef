-- Each file's latest creation or deletion.
SELECT *
FROM storage_events
WHERE event_type IN ('created', 'deleted')
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY event_time DESC, event_id DESC) = 1
