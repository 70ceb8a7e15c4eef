-- uses: track_points
WITH airborne AS (
    SELECT *, record_ts::DATE AS day FROM track_points
    WHERE air_ground = 'A' AND aircraft_alt_baro IS NOT NULL
), fits AS (
    SELECT feed, day, count(*) AS n, count(DISTINCT aircraft_alt_baro) AS heights,
           regr_slope(aircraft_alt_geom, aircraft_alt_baro) AS slope,
           regr_intercept(aircraft_alt_geom, aircraft_alt_baro) AS intercept
    FROM airborne WHERE aircraft_alt_geom IS NOT NULL GROUP BY ALL
)
SELECT aircraft_hex, record_ts, feed, aircraft_alt_baro, coalesce(n, 0) AS training_points,
       if(heights >= 2, intercept + slope * aircraft_alt_baro, NULL) AS estimated_alt_geom
FROM airborne LEFT JOIN fits USING (feed, day)
WHERE aircraft_alt_geom IS NULL
