WITH history AS (
    SELECT id, value, median(value) OVER (PARTITION BY id) AS baseline
    FROM monitored_values WHERE value IS NOT NULL AND record_timestamp < '2024-03-09'
), levels AS (
    SELECT id, baseline, greatest(median(abs(value - baseline)), 1) AS spread
    FROM history GROUP BY ALL HAVING count(*) >= 20
)
SELECT id, record_timestamp, value, baseline, spread
FROM monitored_values JOIN levels USING (id)
WHERE record_timestamp >= '2024-03-09' AND abs(value - baseline) > 5 * spread
