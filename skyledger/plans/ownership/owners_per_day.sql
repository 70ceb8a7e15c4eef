-- uses: enriched_flights
SELECT record_ts::DATE AS day, count(DISTINCT name) AS owner_count
FROM enriched_flights
WHERE record_ts IS NOT NULL
GROUP BY ALL
