-- uses: newest_details
SELECT id, count(*) AS detail_count, count(DISTINCT item_id) AS item_count,
       sum(quantity)::BIGINT AS total_quantity, sum(quantity * price) AS total_amount,
       count(*) - count(quantity * price) AS incomplete_details
FROM newest_details
GROUP BY id
