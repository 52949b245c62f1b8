WITH sold AS (
    SELECT category, product_id, count(*) AS item_count, sum(quantity)::BIGINT AS units,
           sum(unit_price::DECIMAL(30, 2) * quantity)::DECIMAL(30, 2) AS revenue,
           count(*) OVER (PARTITION BY category) AS bucket_count
    FROM order_items JOIN products USING (product_id)
    WHERE category IS NOT NULL GROUP BY category, product_id
)
SELECT sort_metric, category,
       row_number() OVER (PARTITION BY sort_metric, category
                          ORDER BY if(sort_metric = 'units', units, -revenue), product_id)::INT
           AS position,
       product_id, item_count, units, revenue, bucket_count
FROM (SELECT *, unnest(['revenue', 'units']) AS sort_metric FROM sold)
QUALIFY position BETWEEN 6 AND 15
