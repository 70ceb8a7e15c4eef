SELECT postal_code, country, min(day) AS first_day, max(day) AS last_day,
       last_day - first_day + 1 - count(DISTINCT day) AS missing_days,
       count(DISTINCT day) FILTER (copies > 1) AS repeated_days,
       count(DISTINCT day) FILTER (min_temperature_air_2m_f > max_temperature_air_2m_f)
           AS inverted_days
FROM (SELECT *, date_valid_std AS day,
             count(*) OVER (PARTITION BY postal_code, country, date_valid_std) AS copies
      FROM weather_history WHERE day IS NOT NULL)
GROUP BY postal_code, country
