-- Every element of every order file that is a JSON array, and whether its whole file fits.
WITH listed AS (
    SELECT filename, file_last_modified, unnest(elements) AS e,
           generate_subscripts(elements, 1) AS place
    FROM (SELECT *, try(json_extract(body, '$[*]')) AS elements FROM order_detail_files)
), sent AS (
    SELECT *, json_extract_string(e, ['DETAIL_ID', 'ID', 'ITEM_ID', 'QUANTITY', 'PRICE']) AS texts
    FROM listed
), typed AS (
    SELECT *, try_cast(texts[1] AS DECIMAL(38, 0)) AS detail_id,
           try_cast(texts[2] AS DECIMAL(38, 0)) AS id,
           try_cast(texts[3] AS DECIMAL(38, 0)) AS item_id,
           try_cast(texts[4] AS DECIMAL(5, 0)) AS quantity,
           try_cast(texts[5] AS DECIMAL(38, 6)) AS price
    FROM sent
)
SELECT *, bool_and(list_count(texts) = list_count(
              [detail_id::DOUBLE, id::DOUBLE, item_id::DOUBLE, quantity::DOUBLE, price::DOUBLE]
          )) OVER (PARTITION BY filename) AS file_fits
FROM typed
