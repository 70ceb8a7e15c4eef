-- uses: track_points
SELECT aircraft_hex, lag(record_ts) OVER track AS left_ts, record_ts AS arrived_ts,
       lag(feed) OVER track AS from_feed, feed AS to_feed,
       epoch(arrived_ts - left_ts) AS transit_seconds
FROM track_points
WINDOW track AS (PARTITION BY aircraft_hex ORDER BY record_ts)
QUALIFY from_feed <> to_feed AND transit_seconds <= 12 * 3600
