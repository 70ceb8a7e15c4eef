SELECT start_time, end_time, warehouse_id, warehouse_name, COLUMNS('credits_.*')::DECIMAL(38, 9)
FROM warehouse_metering
UNION ALL BY NAME
SELECT start_time, end_time, service AS warehouse_name, sum(credits_used) AS credits_used
FROM service_usage
GROUP BY ALL
