WITH {{search/cte_postings}}, {{search/cte_query_terms}}, searches AS (
    SELECT search_id, category AS wanted_category, min_views, list(coalesce(clause, '')) AS present
    FROM saved_searches s LEFT JOIN query_terms USING (search_id)
    WHERE s.kind = 'bool' GROUP BY ALL
), evidence AS (
    SELECT search_id, product_id, list(clause) AS clauses, sum(contribution) AS relevance
    FROM query_terms JOIN postings USING (term) WHERE field = 'description' GROUP BY ALL
), scored AS (
    SELECT search_id, product_id, round(coalesce(relevance, 0), 6) AS score,
           coalesce(clauses, []) AS met
    FROM searches
    JOIN products ON (wanted_category IS NULL OR wanted_category = category)
                 AND (min_views IS NULL OR view_count >= min_views)
    LEFT JOIN evidence USING (search_id, product_id)
    WHERE 'must_not_text' NOT IN met
      AND CASE WHEN 'query_text' IN present THEN 'query_text' IN met
               WHEN 'should_text' IN present AND wanted_category IS NULL AND min_views IS NULL
                   THEN 'should_text' IN met
               ELSE true END
), {{search/cte_ten_best}}
SELECT search_id, product_id, rank, score FROM ten_best
