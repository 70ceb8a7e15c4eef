-- uses: enriched_flights
SELECT CASE grouping(mfr, model) WHEN 0 THEN 'model' WHEN 1 THEN 'mfr' ELSE 'total' END AS level,
       mfr, model, count(*) AS row_count, count(DISTINCT aircraft_hex) AS aircraft_count,
       count(DISTINCT name) AS owner_count, max(no_seats) AS max_seats,
       avg(horsepower) AS mean_horsepower
FROM enriched_flights
GROUP BY ROLLUP (mfr, model)
