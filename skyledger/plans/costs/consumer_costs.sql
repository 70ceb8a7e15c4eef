-- The compute cost of each consumer and month.
-- uses: billed_usage
SELECT month, consumer, 3 * sum(credits_used) AS cost
FROM billed_usage
WHERE credits_used IS NOT NULL
GROUP BY ALL
