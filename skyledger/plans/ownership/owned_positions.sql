-- Timed positions, once for each name under which their aircraft is registered.
-- uses: feed_positions, registrations
SELECT *
FROM feed_positions
JOIN (SELECT DISTINCT mode_s_hex_code AS aircraft_hex, name FROM registrations) USING (aircraft_hex)
WHERE name IS NOT NULL AND record_ts IS NOT NULL
