WITH {{search/cte_postings}}, {{search/cte_query_terms}}, merged AS (
    SELECT term, product_id, sum(tf) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM postings GROUP BY term, product_id
), scored AS (
    SELECT search_id, product_id,
           round(sum(tf * ln((SELECT count(*) FROM products) / df)), 6) AS score
    FROM query_terms JOIN merged USING (term) WHERE kind = 'match' GROUP BY ALL
), {{search/cte_ten_best}}
SELECT search_id, product_id, rank, score FROM ten_best
