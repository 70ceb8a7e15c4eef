-- uses: consumer_costs
SELECT c.*, c.cost / nullif(sum(c.cost) OVER (PARTITION BY c.month), 0) AS cost_share,
       rank() OVER (PARTITION BY c.month ORDER BY c.cost DESC) AS cost_rank,
       c.cost - earlier.cost AS cost_change
FROM consumer_costs c
LEFT JOIN consumer_costs earlier
       ON earlier.consumer = c.consumer AND earlier.month = c.month - INTERVAL 1 MONTH
