-- uses: track_steps
SELECT *, distance_km / (epoch(record_ts - previous_ts) / 3600) AS speed_kmh
FROM track_steps
WHERE speed_kmh > 2000
