WITH {{search/cte_postings}}, phrases AS (
    SELECT search_id,
           [lower(token) FOR token IN regexp_extract_all(query_text, '[\p{L}\p{N}]+')] AS phrase
    FROM saved_searches WHERE kind = 'phrase'
), weights AS (
    SELECT search_id, sum(idf) AS weight
    FROM (SELECT search_id, unnest(phrase) AS term FROM phrases)
    JOIN (SELECT DISTINCT term, idf FROM postings WHERE field = 'description') USING (term)
    GROUP BY search_id
), found AS (
    SELECT search_id, product_id, dl, avgdl,
           len([p FOR p IN positions IF tokens[p + 1:p + len(phrase)] = phrase])::INT AS f
    FROM phrases JOIN postings ON term = phrase[1] JOIN texts USING (field, product_id)
    WHERE field = 'description'
), scored AS (
    SELECT *, round(weight * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * dl / avgdl)), 6) AS score
    FROM found JOIN weights USING (search_id) WHERE f > 0
), {{search/cte_ten_best}}
SELECT search_id, product_id, rank, f AS phrase_count, score, total_hits FROM ten_best
