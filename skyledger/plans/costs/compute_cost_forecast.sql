-- uses: consumer_costs
WITH history AS (
    SELECT consumer, cost, date_diff('month', DATE '2023-01-01', month) AS n
    FROM consumer_costs WHERE month < DATE '2024-03-01'
), fits AS (
    SELECT consumer, regr_slope(coalesce(cost, 0), n) AS slope,
           regr_intercept(coalesce(cost, 0), n) AS intercept
    FROM (SELECT DISTINCT consumer, unnest(range(14)) AS n FROM history)
    LEFT JOIN history USING (consumer, n)
    GROUP BY consumer
)
SELECT consumer, (DATE '2023-01-01' + to_months(n))::DATE AS month, slope AS monthly_trend,
       greatest(intercept + slope * n, 0) AS forecast_cost
FROM (SELECT *, unnest([14, 15, 16]) AS n FROM fits)
