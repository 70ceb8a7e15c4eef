-- uses: track_points
WITH airborne AS (
    SELECT * FROM track_points WHERE air_ground = 'A' AND lat IS NOT NULL
), pairs AS (
    SELECT a.aircraft_hex AS hex_a, b.aircraft_hex AS hex_b, least(a.record_ts, b.record_ts) AS ts,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))
               AS km
    FROM airborne a JOIN airborne b
      ON b.record_ts BETWEEN a.record_ts - INTERVAL 10 SECOND AND a.record_ts + INTERVAL 10 SECOND
    WHERE abs(a.aircraft_alt_baro - b.aircraft_alt_baro) <= 500
)
SELECT hex_a, hex_b, ts::DATE AS day, count(*) AS pair_count, min(ts) AS first_ts,
       min(km) AS min_distance_km
FROM pairs
WHERE if(hex_a < hex_b, km, NULL) <= 1
GROUP BY ALL
