-- The lines that hold one JSON object.
-- uses: feed_lines
SELECT feed, filename, line_number AS file_row_number, file_last_modified, record_dt,
       CASE WHEN outcome = 'loaded' THEN line_text END AS v
FROM feed_lines
WHERE outcome = 'loaded'
