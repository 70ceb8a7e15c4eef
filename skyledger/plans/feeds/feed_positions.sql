-- The position columns of each feed.
-- uses: observations
SELECT feed, aircraft_gs, aircraft_nav_heading, aircraft_alt_baro, aircraft_squawk,
       aircraft_alt_geom, aircraft_lon, aircraft_flight, aircraft_hex, record_ts, aircraft_lat,
       air_ground, filename, file_row_number
FROM observations
