WITH items AS (
    SELECT category, shipping_country, unit_price, unit_price::DECIMAL(20, 2) * quantity AS revenue
    FROM order_items JOIN products USING (product_id) LEFT JOIN shop_orders USING (order_id)
    WHERE category IS NOT NULL
), categories AS (
    SELECT category, row_number() OVER (ORDER BY count(*) DESC, category)::INT AS category_rank,
           count(*) AS category_items, sum(revenue)::DECIMAL(30, 2) AS category_revenue,
           avg(unit_price)::DOUBLE AS avg_price
    FROM items GROUP BY category QUALIFY category_rank <= 10
), countries AS (
    SELECT category, shipping_country, count(*) AS country_items,
           sum(revenue)::DECIMAL(30, 2) AS country_revenue
    FROM items WHERE shipping_country IS NOT NULL GROUP BY category, shipping_country
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, shipping_country) <= 3
)
SELECT category, shipping_country, category_rank, category_items, category_revenue, avg_price,
       country_items, country_revenue
FROM categories LEFT JOIN countries USING (category)
