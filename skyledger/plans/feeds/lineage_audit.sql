-- uses: feed_documents
SELECT feed, count(filename) AS row_count, count(DISTINCT filename) AS file_count,
       max(file_row_number) AS max_file_row_number,
       count(DISTINCT filename) FILTER (contains(filename, year_folder)) AS files_2022
FROM (VALUES ('flat', '/year=2022/'), ('nested', '/2022/')) AS feeds (feed, year_folder)
LEFT JOIN feed_documents USING (feed)
GROUP BY feed
