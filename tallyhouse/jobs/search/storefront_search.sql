WITH {{search/cte_postings}}, {{search/cte_query_terms}}, field_scores AS (
    SELECT search_id, product_id, sum(contribution) * if(field = 'product_name', 2, 1) AS score
    FROM query_terms JOIN postings USING (term) WHERE kind = 'match'
    GROUP BY search_id, product_id, field
), sales AS (
    SELECT product_id, sum(quantity) AS sold FROM order_items GROUP BY product_id
), scored AS (
    SELECT search_id, product_id, round(max(score), 6) AS score,
           coalesce(sold, 0)::BIGINT AS sales_count
    FROM field_scores JOIN products USING (product_id) LEFT JOIN sales USING (product_id)
    WHERE stock_quantity > 0 AND price <= 1500 GROUP BY ALL
)
SELECT search_id, product_id,
       row_number() OVER (PARTITION BY search_id
                          ORDER BY score DESC, sales_count DESC, product_id)::INT AS rank,
       score, sales_count
FROM scored QUALIFY rank <= 10
