-- uses: unified_positions, registrations, aircraft_models, aircraft_engines
SELECT p.*, r.* EXCLUDE (source_line),
       m.code, m.mfr, m.model, type_eng, ac_weight, no_seats, no_eng, horsepower, thrust
FROM unified_positions p
LEFT JOIN registrations r ON aircraft_hex = mode_s_hex_code
LEFT JOIN aircraft_models m ON mfr_mdl_code = m.code
LEFT JOIN aircraft_engines ON eng_mfr_mdl = engine_number
