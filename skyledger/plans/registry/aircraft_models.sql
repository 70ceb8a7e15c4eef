-- The loaded model rows.
-- uses: registry_lines
SELECT texts[1] AS code, texts[2] AS mfr, texts[3] AS model, texts[4] AS type_acft,
       texts[5] AS type_eng, texts[6] AS ac_cat, numbers[7] AS build_cert_ind,
       numbers[8] AS no_eng, numbers[9] AS no_seats, texts[10] AS ac_weight, texts[11] AS speed,
       texts[12] AS tc_data_sheet, texts[13] AS tc_data_holder
FROM registry_lines
WHERE part = 'model' AND outcome = 'loaded'
