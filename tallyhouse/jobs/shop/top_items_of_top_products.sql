WITH most_ordered AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS product_rank,
           count(*) AS item_count
    FROM order_items GROUP BY product_id QUALIFY product_rank <= 3
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id
                          ORDER BY unit_price DESC, item_id)::INT AS hit_rank,
       product_rank, item_count, item_id, order_id, unit_price
FROM order_items JOIN most_ordered USING (product_id)
QUALIFY hit_rank <= 2
