-- uses: unified_positions, deciding_events
SELECT *
FROM unified_positions
WHERE filename NOT IN (SELECT filename FROM deciding_events WHERE event_type = 'deleted')
