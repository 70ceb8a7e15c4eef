-- The checks that see a value over 100, tried against every minute near each reading.
SELECT scheduled_time, count(*) AS breach_count, max(value) AS max_value
FROM (SELECT *, date_trunc('minute', record_timestamp) + to_minutes(unnest([0, 1, 2]))
                    AS scheduled_time
      FROM monitored_values WHERE value > 100)
WHERE record_timestamp BETWEEN scheduled_time - INTERVAL 1 MINUTE AND scheduled_time
  AND inserted_at <= scheduled_time
GROUP BY scheduled_time
