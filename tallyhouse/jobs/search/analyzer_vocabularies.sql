WITH occurrences AS (
    SELECT 'standard' AS analyzer, product_id,
           lower(unnest(regexp_extract_all(description, '[\p{L}\p{N}]+'))) AS term FROM products
    UNION ALL
    SELECT 'simple', product_id, lower(unnest(regexp_extract_all(description, '\p{L}+')))
    FROM products
    UNION ALL
    SELECT 'whitespace', product_id, unnest(regexp_extract_all(description, '[^[:space:]]+'))
    FROM products
    UNION ALL
    SELECT 'keyword', product_id, product_name FROM products WHERE product_name <> ''
)
SELECT analyzer, term, count(DISTINCT product_id) AS doc_count, count(*) AS total_count
FROM occurrences GROUP BY ALL
