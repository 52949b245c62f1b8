WITH {{search/cte_postings}}, {{search/cte_query_terms}}, field_scores AS (
    SELECT search_id, product_id, sum(contribution) AS score
    FROM query_terms JOIN postings USING (term) WHERE kind = 'match'
    GROUP BY search_id, product_id, field
), scored AS (
    SELECT search_id, product_id, round(max(score), 6) AS score FROM field_scores GROUP BY ALL
), {{search/cte_ten_best}}
SELECT search_id, product_id, rank, score, total_hits, product_name, category, price
FROM ten_best JOIN products USING (product_id)
