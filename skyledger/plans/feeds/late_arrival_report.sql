-- uses: observations
SELECT feed, day, count(*) AS position_count,
       count(*) FILTER (delay > 3600) AS late_count,
       count(*) FILTER (record_dt IS DISTINCT FROM day) AS other_folder_count,
       count(*) FILTER (file_last_modified::DATE <> day) AS other_arrival_day_count,
       max(delay) AS max_delay_seconds
FROM (SELECT *, record_ts::DATE AS day,
             (epoch_us(file_last_modified) - epoch_us(record_ts)) / 1e6 AS delay
      FROM observations WHERE record_ts IS NOT NULL)
GROUP BY feed, day
