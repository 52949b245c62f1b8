{{search/cte_postings}}, {{search/cte_query_terms}}, matched AS (
    SELECT * FROM query_terms JOIN postings USING (term)
    WHERE kind = 'match' AND field = 'description'
), hits AS (
    SELECT search_id, product_id, sum(contribution) AS relevance FROM matched GROUP BY ALL
)
