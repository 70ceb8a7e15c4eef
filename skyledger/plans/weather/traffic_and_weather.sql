-- uses: track_points
WITH sites AS (
    SELECT if(postal_code = 'Z-FLAT', 'flat', 'nested') AS feed, date_valid_std AS day,
           min_temperature_air_2m_f AS low, avg_temperature_air_2m_f AS mean,
           max_temperature_air_2m_f AS high
    FROM weather_history WHERE country = 'US' AND postal_code IN ('Z-FLAT', 'Z-NEST')
)
SELECT *
FROM (SELECT feed, record_ts::DATE AS day, count(*) AS point_count,
             count(DISTINCT aircraft_hex) AS aircraft_count
      FROM track_points GROUP BY ALL)
LEFT JOIN (SELECT feed, day, min(low) FILTER (isfinite(low)) AS min_temperature_f,
                  avg(mean) FILTER (isfinite(mean)) AS avg_temperature_f,
                  max(high) FILTER (isfinite(high)) AS max_temperature_f
           FROM sites GROUP BY ALL) USING (feed, day)
