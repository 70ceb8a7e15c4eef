-- uses: owned_positions
SELECT name, count(*) FILTER (years = [2021, 2022]) AS kept_count,
       count(*) FILTER (years = [2022]) AS added_count,
       count(*) FILTER (years = [2021]) AS dropped_count
FROM (SELECT name, aircraft_hex, list_sort(list(DISTINCT year(record_ts))) AS years
      FROM owned_positions WHERE year(record_ts) IN (2021, 2022) GROUP BY ALL)
GROUP BY name
