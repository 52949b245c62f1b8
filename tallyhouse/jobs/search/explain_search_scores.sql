WITH {{search/cte_description_hits}}, scored AS (
    SELECT *, round(relevance, 6) AS score FROM hits
), {{search/cte_ten_best}}
SELECT search_id, product_id, term, rank, tf, dl, df, avgdl, idf, contribution
FROM ten_best JOIN matched USING (search_id, product_id)
