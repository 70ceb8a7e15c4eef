-- uses: track_points
SELECT floor(lat * 16)::BIGINT AS lat_cell, floor(lon * 16)::BIGINT AS lon_cell,
       floor(aircraft_alt_baro / 5000)::BIGINT AS altitude_band, count(*) AS point_count,
       count(DISTINCT aircraft_hex) AS aircraft_count, avg(aircraft_gs) AS mean_gs
FROM track_points
WHERE lat IS NOT NULL
GROUP BY ALL
