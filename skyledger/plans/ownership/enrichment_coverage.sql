-- uses: feed_positions, registrations, aircraft_models, aircraft_engines
SELECT feed, date_trunc('month', record_ts)::DATE AS month, count(*) AS position_count,
       count(*) FILTER (aircraft_hex IN (SELECT mode_s_hex_code FROM registrations))
           AS with_registration,
       count(*) FILTER (aircraft_hex IN (SELECT mode_s_hex_code FROM registrations
                                         JOIN aircraft_models ON mfr_mdl_code = code))
           AS with_model,
       count(*) FILTER (aircraft_hex IN (SELECT mode_s_hex_code FROM registrations
                                         JOIN aircraft_engines ON eng_mfr_mdl = engine_number))
           AS with_engine,
       count(*) FILTER (upper(trim(aircraft_hex, ' '))
                        IN (SELECT upper(mode_s_hex_code) FROM registrations))
           AS with_registration_normalized
FROM feed_positions
GROUP BY feed, month
