-- uses: fired_checks
SELECT id, value, record_timestamp, inserted_at,
       if(last_check IS NULL, 'no_timestamp', 'late') AS reason, last_check,
       if(last_check IS NULL, NULL, scheduled_time IS NOT NULL) AS check_fired
FROM (SELECT *, date_trunc('minute', record_timestamp) + INTERVAL 1 MINUTE AS last_check
      FROM monitored_values WHERE value > 100)
LEFT JOIN fired_checks ON scheduled_time = last_check
WHERE last_check IS NULL OR inserted_at > last_check
