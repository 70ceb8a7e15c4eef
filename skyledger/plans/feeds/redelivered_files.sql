-- uses: feed_lines
SELECT feed, filename,
       first(filename) OVER (PARTITION BY feed, content ORDER BY landed, filename)
           AS original_filename,
       len(content) AS line_count
FROM (SELECT feed, filename, list(line_text ORDER BY line_number) AS content,
             max(file_last_modified) AS landed
      FROM feed_lines GROUP BY ALL)
QUALIFY filename <> original_filename
