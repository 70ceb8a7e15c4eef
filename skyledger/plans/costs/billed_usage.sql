-- The ledger since the budget began, by consumer and month.
-- uses: usage_ledger
SELECT coalesce(warehouse_name, 'UNKNOWN') AS consumer, start_time,
       date_trunc('month', start_time)::DATE AS month, credits_used
FROM usage_ledger
WHERE year(start_time) >= 2023
