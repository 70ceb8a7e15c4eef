-- uses: monthly_compute_cost, monthly_storage_cost
SELECT *, compute_costs + avg_storage_costs AS total_monthly_cost,
       sum(total_monthly_cost) OVER (ORDER BY month) AS running_total,
       400 - running_total AS amount_remaining
FROM (SELECT month,
             CASE WHEN s.month IS NULL THEN 'compute_only'
                  WHEN c.month IS NULL THEN 'storage_only' ELSE 'both' END AS coverage,
             coalesce(compute_costs, 0) AS compute_costs,
             coalesce(avg_storage_cost, 0) AS avg_storage_costs
      FROM monthly_compute_cost c FULL JOIN monthly_storage_cost s USING (month))
