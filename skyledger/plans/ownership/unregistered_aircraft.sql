-- uses: track_points, registrations
SELECT aircraft_hex, count(*) AS point_count, count(DISTINCT record_ts::DATE) AS day_count,
       min(record_ts) AS first_seen, max(record_ts) AS last_seen,
       arg_max(aircraft_flight, record_ts) AS last_flight
FROM track_points ANTI JOIN registrations ON aircraft_hex = upper(mode_s_hex_code)
GROUP BY aircraft_hex
