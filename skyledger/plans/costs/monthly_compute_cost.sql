-- uses: billed_usage
SELECT month, sum(credits_used) AS total_credits, 3 * total_credits AS compute_costs
FROM billed_usage
GROUP BY month
