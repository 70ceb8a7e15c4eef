-- uses: registrations, aircraft_models, aircraft_engines
SELECT issue, key_value, count(*) AS row_count
FROM (
    SELECT 'repeated_hex' AS issue, mode_s_hex_code AS key_value FROM registrations
    UNION ALL SELECT 'repeated_model', code FROM aircraft_models
    UNION ALL SELECT 'repeated_engine', engine_number::VARCHAR FROM aircraft_engines
    UNION ALL SELECT 'unknown_model', mfr_mdl_code
              FROM registrations ANTI JOIN aircraft_models ON mfr_mdl_code = code
    UNION ALL SELECT 'unknown_engine', eng_mfr_mdl::VARCHAR
              FROM registrations ANTI JOIN aircraft_engines ON eng_mfr_mdl = engine_number
)
WHERE key_value IS NOT NULL
GROUP BY issue, key_value
HAVING count(*) > 1 OR issue LIKE 'unknown%'
