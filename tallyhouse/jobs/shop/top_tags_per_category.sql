SELECT category, tag,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag)::INT AS rank,
       count(*) AS product_count, min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT product_id, category, price, unnest(tags) AS tag FROM products)
WHERE tag IS NOT NULL GROUP BY category, tag QUALIFY rank <= 5
