-- uses: feed_lines, deciding_events
SELECT filename,
       CASE WHEN event_type IS NULL THEN 'unannounced'
            WHEN event_type = 'created' AND landed_at IS NULL THEN 'undelivered'
            WHEN event_type = 'deleted' AND landed_at IS NOT NULL THEN 'withdrawn' END AS issue,
       landed_at, event_time
FROM (SELECT filename, max(file_last_modified) AS landed_at
      FROM (FROM feed_lines UNION ALL BY NAME FROM order_detail_files) GROUP BY filename)
FULL JOIN deciding_events USING (filename)
WHERE issue IS NOT NULL
