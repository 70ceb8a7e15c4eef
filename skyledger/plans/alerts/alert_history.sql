-- uses: fired_checks
SELECT scheduled_time, if(breach_count > 0, 'TRIGGERED', 'CONDITION_FALSE') AS state
FROM generate_series(TIMESTAMP '2024-03-10 23:00', TIMESTAMP '2024-03-11', INTERVAL 1 MINUTE)
     AS schedule (scheduled_time)
LEFT JOIN fired_checks USING (scheduled_time)
