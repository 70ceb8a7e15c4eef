-- Every registry line with its trimmed fields, read as text, numbers and dates, and its outcome.
WITH lines AS (
    SELECT 'master' AS part, *, [4, 6, 14, 20, 22, 31] AS number_at, [16, 17, 24, 30] AS date_at
    FROM registry_master_lines
    UNION ALL
    SELECT 'filing', *, [4, 6, 14, 20, 22, 31], [16, 17, 24, 30] FROM registry_filing_lines
    UNION ALL SELECT 'model', *, [7, 8, 9], [] FROM registry_model_lines
    UNION ALL SELECT 'engine', *, [4, 5, 6], [] FROM registry_engine_lines
), split AS (
    SELECT *, [nullif(trim(x, ' '), '') FOR x IN string_split(line_text, ',')] AS texts FROM lines
), converted AS (
    SELECT *,
           [if(regexp_full_match(x, '[+-]?[0-9.]+'),
               try_cast(round(try_cast(x AS DECIMAL(38, 18))) AS BIGINT), NULL) FOR x IN texts]
               AS numbers,
           [if(regexp_full_match(x, '\d{8}|\d{4}-\d\d-\d\d'),
               try_strptime(replace(x, '-', ''), '%Y%m%d')::DATE, NULL) FOR x IN texts] AS dates
    FROM split
)
SELECT *,
       CASE WHEN line_number = 1 OR trim(line_text, ' ') = '' THEN 'skipped'
            WHEN len([i FOR i IN number_at IF texts[i] IS NOT NULL AND numbers[i] IS NULL])
               + len([i FOR i IN date_at IF texts[i] IS NOT NULL AND dates[i] IS NULL]) > 0
            THEN 'rejected' ELSE 'loaded' END AS outcome
FROM converted
