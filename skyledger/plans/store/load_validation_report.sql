-- uses: feed_lines, registry_lines
SELECT source, filename, count(*) FILTER (outcome = 'loaded') AS good_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped_lines,
       count(*) FILTER (outcome = 'rejected') AS rejected_lines,
       min(line_number) FILTER (outcome = 'rejected') AS first_error_line,
       arg_min(line_text, line_number) FILTER (outcome = 'rejected') AS first_error_text,
       rejected_lines = 0 AS passes
FROM (SELECT feed AS source, filename, line_number, line_text, outcome FROM feed_lines
      UNION ALL
      SELECT part, filename, line_number, line_text, outcome FROM registry_lines)
GROUP BY source, filename
