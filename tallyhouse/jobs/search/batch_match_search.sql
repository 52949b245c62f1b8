WITH {{search/cte_description_hits}}, scored AS (
    SELECT *, round(relevance, 6) AS score FROM hits
), {{search/cte_ten_best}}
SELECT search_id, product_id, rank, score, total_hits FROM ten_best
