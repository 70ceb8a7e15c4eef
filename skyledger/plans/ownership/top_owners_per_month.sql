-- uses: owned_positions
SELECT month,
       row_number() OVER (PARTITION BY month
                          ORDER BY aircraft_count DESC, position_count DESC, name) AS owner_rank,
       name, aircraft_count, position_count
FROM (SELECT date_trunc('month', record_ts)::DATE AS month, name,
             count(DISTINCT aircraft_hex) AS aircraft_count, count(*) AS position_count
      FROM owned_positions GROUP BY ALL)
QUALIFY owner_rank <= 10
