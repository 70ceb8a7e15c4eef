-- uses: feed_lines, order_elements, deciding_events
WITH taken AS (
    SELECT 'flat-0001/' AS stage_folder, filename, false AS failed,
           count(*) FILTER (outcome = 'loaded') AS row_count
    FROM feed_lines WHERE feed = 'flat' GROUP BY ALL
    UNION ALL
    SELECT 'ordr-0001/', filename,
           bool_or(kind IS DISTINCT FROM 'ARRAY' OR file_fits IS FALSE), count(*) FILTER (file_fits)
    FROM (SELECT filename, try(json_type(body)) AS kind FROM order_detail_files)
    LEFT JOIN order_elements USING (filename)
    GROUP BY filename
), pending AS (
    SELECT stage_folder, event_time
    FROM (SELECT *, filename[:10] AS stage_folder FROM deciding_events WHERE event_type = 'created')
    ANTI JOIN taken USING (stage_folder, filename)
)
SELECT stage_folder, count(*) FILTER (NOT failed) AS files_loaded,
       count(*) FILTER (failed) AS files_failed, count(event_time) AS files_pending,
       coalesce(sum(row_count), 0)::BIGINT AS rows_loaded, min(event_time) AS oldest_pending
FROM (VALUES ('flat-0001/'), ('ordr-0001/')) AS loads (stage_folder)
LEFT JOIN (FROM taken UNION ALL BY NAME FROM pending) USING (stage_folder)
GROUP BY stage_folder
