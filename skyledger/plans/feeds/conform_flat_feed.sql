-- uses: feed_positions
SELECT * EXCLUDE (feed) FROM feed_positions WHERE feed = 'flat'
