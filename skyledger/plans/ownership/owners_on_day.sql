-- uses: owned_positions
SELECT record_ts::DATE AS day, name, count(DISTINCT aircraft_hex) AS aircraft_count,
       count(*) AS position_count
FROM owned_positions
WHERE day = DATE '2020-12-25'
GROUP BY ALL
