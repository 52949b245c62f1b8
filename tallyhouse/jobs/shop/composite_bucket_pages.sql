WITH buckets AS (
    SELECT product_name, category, count(*) AS item_count,
           row_number() OVER (ORDER BY product_name, category) - 1 AS earlier
    FROM order_items JOIN products USING (product_id)
    WHERE category IS NOT NULL GROUP BY product_name, category
)
SELECT product_name, category, item_count, earlier // 100 + 1 AS page_no,
       (earlier % 100 + 1)::INT AS position
FROM buckets
