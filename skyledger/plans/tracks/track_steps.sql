-- Each point with coordinates, and the time of and distance from the one before it.
-- uses: track_points
SELECT aircraft_hex, record_ts, lag(record_ts) OVER track AS previous_ts,
       2 * 6371 * asin(sqrt(
           sin(radians(lat - lag(lat) OVER track) / 2) ** 2
           + cos(radians(lat)) * cos(radians(lag(lat) OVER track))
             * sin(radians(lon - lag(lon) OVER track) / 2) ** 2)) AS distance_km
FROM track_points
WHERE lat IS NOT NULL
WINDOW track AS (PARTITION BY aircraft_hex ORDER BY record_ts)
