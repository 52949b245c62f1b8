WITH {{search/cte_postings}}
SELECT field, term, product_id, tf, positions, dl, df, ttf FROM postings
