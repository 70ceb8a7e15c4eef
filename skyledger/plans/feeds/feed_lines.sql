-- Every line of both feeds with its outcome and the date of its folder.
SELECT *,
       CASE WHEN trim(line_text, ' ') = '' THEN 'skipped'
            WHEN try(json_type(line_text)) = 'OBJECT' THEN 'loaded'
            ELSE 'rejected' END AS outcome,
       CASE WHEN regexp_full_match(folder, '\d{4}/\d\d/\d\d')
            THEN try_strptime(folder, '%Y/%m/%d')::DATE END AS record_dt
FROM (
    SELECT 'flat' AS feed, *, filename[16:20] || filename[27:29] || filename[34:35] AS folder
    FROM flat_feed_lines
    UNION ALL
    SELECT 'nested', *, filename[11:20] FROM nested_feed_lines
)
