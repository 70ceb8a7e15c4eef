-- uses: fired_checks
SELECT min(scheduled_time) AS first_check, max(scheduled_time) AS last_check,
       count(*) AS check_count, sum(breach_count)::BIGINT AS breach_count,
       max(max_value) AS max_value
FROM (SELECT *, scheduled_time - to_minutes(row_number() OVER (ORDER BY scheduled_time)) AS run
      FROM fired_checks)
GROUP BY run
