-- uses: monthly_compute_cost, monthly_storage_cost
SELECT month, compute_costs, avg_storage_cost AS avg_storage_costs,
       compute_costs + avg_storage_cost AS total_monthly_cost,
       sum(total_monthly_cost) OVER (ORDER BY month) AS running_total,
       400 - running_total AS amount_remaining
FROM monthly_compute_cost JOIN monthly_storage_cost USING (month)
