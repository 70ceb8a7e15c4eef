-- uses: feed_documents
WITH objects AS (
    SELECT feed, filename, file_last_modified, 'document' AS level, v::JSON AS object
    FROM feed_documents
    UNION ALL
    SELECT feed, filename, file_last_modified, 'aircraft', unnest(json_extract(v, '$.aircraft[*]'))
    FROM feed_documents WHERE feed = 'nested'
), members AS (
    SELECT * EXCLUDE (object), unnest(json_keys(object)) AS field_name,
           unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT feed, date_trunc('month', file_last_modified)::DATE AS month, level, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, count(DISTINCT filename) AS file_count
FROM members
GROUP BY ALL
