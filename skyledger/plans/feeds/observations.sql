-- The typed positions of both feeds, beside the text that each value was made from.
-- uses: feed_documents
WITH listed AS (
    SELECT *, unnest(aircraft) AS a, generate_subscripts(aircraft, 1) AS place
    FROM (SELECT *, json_extract(v, '$.aircraft[*]') AS aircraft
          FROM feed_documents WHERE feed = 'nested')
), sent AS (
    SELECT feed, filename, file_row_number, file_last_modified, record_dt, 1 AS place,
           v ->> 'gs' AS sent_gs, v ->> 'heading' AS sent_nav_heading,
           v ->> 'baro_alt' AS sent_alt_baro, v ->> 'squawk' AS sent_squawk,
           v ->> 'gps_alt' AS sent_alt_geom, v ->> 'lon' AS sent_lon, v ->> 'lat' AS sent_lat,
           v ->> 'ident' AS aircraft_flight, v ->> 'hexid' AS aircraft_hex,
           v ->> 'clock' AS time_text, v ->> 'air_ground' AS state_text
    FROM feed_documents WHERE feed = 'flat'
    UNION ALL
    SELECT feed, filename, file_row_number, file_last_modified, record_dt, place,
           a ->> 'gs', a ->> 'true_heading', a ->> 'alt_baro', a ->> 'squawk', a ->> 'alt_geom',
           a ->> 'lon', a ->> 'lat', a ->> 'flight', a ->> 'hex', v ->> 'now', NULL
    FROM listed
), typed AS (
    SELECT *,
           try_cast(round(try_cast(COLUMNS('sent_(.*)') AS DECIMAL(38, 18))) AS BIGINT)
               AS 'aircraft_\1',
           feed = 'nested' AND sent_alt_baro = 'ground' AS is_parked
    FROM sent
)
SELECT * REPLACE (if(is_parked, 0, aircraft_alt_baro) AS aircraft_alt_baro),
       CASE WHEN feed = 'flat' THEN state_text
            WHEN is_parked THEN 'G'
            WHEN try_cast(sent_alt_baro AS DECIMAL(38, 18)) <> 0 THEN 'A' END AS air_ground,
       CASE WHEN time_text LIKE '____-__-___%' THEN try_cast(time_text AS TIMESTAMP)
            WHEN try_cast(time_text AS DECIMAL(24, 6)) BETWEEN -62135596800 AND 253402300799.999999
            THEN make_timestamp((time_text::DECIMAL(24, 6) * 1000000)::BIGINT) END AS record_ts
FROM typed
