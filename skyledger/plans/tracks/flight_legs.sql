-- uses: track_points, track_steps
WITH gaps AS (
    SELECT *, record_ts - lag(record_ts) OVER (PARTITION BY aircraft_hex ORDER BY record_ts) AS gap
    FROM track_points
), labelled AS (
    SELECT *, max(record_ts) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY aircraft_hex ORDER BY record_ts) AS start_ts
    FROM gaps
)
SELECT aircraft_hex, start_ts, max(record_ts) AS end_ts, count(*) AS point_count,
       arg_min(aircraft_flight, record_ts) AS aircraft_flight,
       max(aircraft_alt_baro) AS max_alt_baro, max(aircraft_gs) AS max_gs,
       coalesce(sum(distance_km) FILTER (previous_ts >= start_ts), 0) AS distance_km
FROM labelled LEFT JOIN track_steps USING (aircraft_hex, record_ts)
GROUP BY aircraft_hex, start_ts
