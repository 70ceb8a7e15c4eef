-- uses: track_points
SELECT aircraft_hex, record_ts, if(air_ground = 'A', 'takeoff', 'landing') AS movement,
       lag(record_ts) OVER track AS previous_ts, feed, aircraft_flight
FROM track_points
WHERE air_ground IN ('A', 'G')
WINDOW track AS (PARTITION BY aircraft_hex ORDER BY record_ts)
QUALIFY air_ground <> lag(air_ground) OVER track AND record_ts - previous_ts <= INTERVAL 5 MINUTE
