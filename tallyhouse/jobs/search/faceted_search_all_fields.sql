WITH {{search/cte_query_terms}}, product_terms AS (
    SELECT product_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS term
    FROM (SELECT product_id, unnest(list_concat([product_name, description, category], tags)) AS text
          FROM products)
), hits AS (
    SELECT search_id, product_id
    FROM query_terms JOIN product_terms USING (term) WHERE kind = 'match'
    UNION
    SELECT search_id, unnest((SELECT list(product_id) FROM products))
    FROM saved_searches WHERE kind = 'match' AND query_text IS NULL
), facets AS (
    SELECT search_id, category, count(*) AS hit_count, min(price) AS min_price,
           max(price) AS max_price,
           (sum(count(*)) OVER (PARTITION BY search_id))::BIGINT AS total_hits
    FROM hits JOIN products USING (product_id) GROUP BY search_id, category
)
SELECT search_id, category,
       row_number() OVER (PARTITION BY search_id ORDER BY hit_count DESC, category)::INT AS rank,
       hit_count, min_price, max_price, total_hits
FROM facets WHERE category IS NOT NULL QUALIFY rank <= 10
