-- uses: observations
SELECT hex AS aircraft_hex, record_ts, feed,
       nullif(upper(trim(aircraft_flight, ' ')), '') AS aircraft_flight,
       if(abs(y) <= 90 AND abs(x) <= 180, y, NULL) AS lat,
       if(abs(y) <= 90 AND abs(x) <= 180, x, NULL) AS lon,
       aircraft_gs, aircraft_alt_baro, aircraft_alt_geom, aircraft_squawk, air_ground
FROM (SELECT *, upper(trim(aircraft_hex, ' ')) AS hex, try_cast(sent_lat AS DOUBLE) AS y,
             try_cast(sent_lon AS DOUBLE) AS x
      FROM observations)
WHERE hex <> '' AND record_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hex, record_ts
                           ORDER BY feed, filename, file_row_number, place) = 1
