SELECT scheduled_time,
       scheduled_time - to_minutes(if(scheduled_time::TIME = '02:30', 31, 1)) AS range_start,
       count(*) AS breach_count
FROM (SELECT *, date_trunc('minute', record_timestamp) + to_minutes(unnest(range(33)))
                    AS scheduled_time
      FROM monitored_values WHERE value > 100)
WHERE scheduled_time::TIME NOT BETWEEN '02:00' AND '02:29'
  AND record_timestamp BETWEEN range_start AND scheduled_time AND inserted_at <= scheduled_time
GROUP BY scheduled_time
