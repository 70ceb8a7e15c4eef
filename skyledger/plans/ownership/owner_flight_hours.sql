-- uses: flight_legs, registration_at_flight_time
SELECT name, date_trunc('month', day)::DATE AS month,
       count(DISTINCT aircraft_hex) AS aircraft_count,
       count(*) AS flight_count, sum(epoch(end_ts - start_ts)) / 3600 AS tracked_hours
FROM (SELECT *, start_ts::DATE AS day FROM flight_legs)
JOIN registration_at_flight_time USING (aircraft_hex, day)
WHERE name IS NOT NULL
GROUP BY ALL
