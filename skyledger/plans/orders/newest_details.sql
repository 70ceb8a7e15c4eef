-- The newest version of each detail in the accepted files.
-- uses: order_elements
SELECT detail_id, id, item_id, quantity, price, filename, count(*) OVER detail AS version_count
FROM order_elements
WHERE file_fits AND detail_id IS NOT NULL
WINDOW detail AS (PARTITION BY detail_id)
QUALIFY row_number() OVER (detail ORDER BY file_last_modified DESC, filename DESC, place DESC) = 1
