-- uses: enriched_flights
SELECT lookup, aircraft_flight, name, mfr, model, record_ts, filename, file_row_number
FROM (SELECT 'ident' AS lookup, * FROM enriched_flights WHERE aircraft_flight = 'Q108VRT'
      UNION ALL
      SELECT 'hex', * FROM enriched_flights WHERE aircraft_hex = '13BBA0')
