ten_best AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS total_hits,
           row_number() OVER (PARTITION BY search_id ORDER BY score DESC, product_id)::INT AS rank
    FROM scored QUALIFY rank <= 10
)
