-- uses: observations
WITH cells AS (
    SELECT feed,
           'aircraft_' || unnest(['gs', 'nav_heading', 'alt_baro', 'squawk', 'alt_geom', 'lon',
                                  'lat']) AS column_name,
           unnest([sent_gs, sent_nav_heading, sent_alt_baro, sent_squawk, sent_alt_geom, sent_lon,
                   sent_lat]) AS sent,
           unnest([aircraft_gs, aircraft_nav_heading, aircraft_alt_baro, aircraft_squawk,
                   aircraft_alt_geom, aircraft_lon, aircraft_lat]) AS kept
    FROM observations
)
SELECT feed, column_name,
       count(*) - count(sent) AS absent_count,
       count(sent) - count(kept) AS unreadable_count,
       count(*) FILTER (try_cast(sent AS DECIMAL(38, 18)) <> kept) AS rounded_count,
       count(kept) - rounded_count AS intact_count
FROM cells
GROUP BY feed, column_name
