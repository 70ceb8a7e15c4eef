-- uses: daily_storage_spend
SELECT date_trunc('month', usage_date)::DATE AS month, avg(total_storage_tb) AS avg_storage,
       23 * avg_storage AS avg_storage_cost
FROM daily_storage_spend
WHERE year(usage_date) >= 2023
GROUP BY month
