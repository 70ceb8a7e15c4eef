-- The loaded master rows, with the file and line that each came from.
-- uses: registry_lines
SELECT texts[1] AS n_number, texts[2] AS serial_number, texts[3] AS mfr_mdl_code,
       numbers[4] AS eng_mfr_mdl, texts[5] AS year_mfr, numbers[6] AS type_registrant,
       texts[7] AS name, texts[8] AS street, texts[9] AS street2, texts[10] AS city,
       texts[11] AS state, texts[12] AS zip_code, texts[13] AS region, numbers[14] AS county,
       texts[15] AS country, dates[16] AS last_action_date, dates[17] AS cert_issue_date,
       texts[18] AS certification, texts[19] AS aircraft_type, numbers[20] AS engine_type,
       texts[21] AS status_code, numbers[22] AS mode_s_code, texts[23] AS fract_owner,
       dates[24] AS air_worth_date, texts[25] AS other_names_1, texts[26] AS other_names_2,
       texts[27] AS other_names_3, texts[28] AS other_names_4, texts[29] AS other_names_5,
       dates[30] AS expiration_date, numbers[31] AS unique_id, texts[32] AS kit_mfr,
       texts[33] AS kit_model, texts[34] AS mode_s_hex_code,
       {'file': filename, 'line': line_number} AS source_line
FROM registry_lines
WHERE part = 'master' AND outcome = 'loaded'
