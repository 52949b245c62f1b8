WITH {{search/cte_description_hits}}, scored AS (
    SELECT search_id, product_id,
           coalesce(epoch(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch(created_at), 0) / 86400
               AS age_days,
           round(relevance * log10(1 + 1.2::DOUBLE * greatest(coalesce(view_count, 1), 0))
                           * pow(0.5, pow(age_days / 30, 2)), 6) AS score
    FROM hits JOIN products USING (product_id)
), {{search/cte_ten_best}}
SELECT search_id, product_id, rank, score FROM ten_best
