-- uses: owned_positions
SELECT name, year(record_ts) AS year, count(DISTINCT aircraft_hex) AS aircraft_count
FROM owned_positions
GROUP BY ALL
