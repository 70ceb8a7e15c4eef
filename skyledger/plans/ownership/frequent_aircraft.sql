-- uses: feed_positions
SELECT feed, aircraft_hex, count(*) AS count_estimate,
       (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_total
FROM feed_positions
WHERE aircraft_hex IS NOT NULL
GROUP BY feed, aircraft_hex
QUALIFY 100 * count_estimate >= feed_total
