-- uses: enriched_flights
SELECT name, mfr, model, record_ts, filename, file_row_number
FROM enriched_flights
WHERE name = 'VEMDROVYX VENTURES LLC'
