WITH texts AS (
    SELECT doc_id, lang, regexp_extract_all(text, '[\p{L}\p{N}]+') AS tokens
    FROM documents WHERE len(tokens) > 0
), occurrences AS (
    SELECT doc_id, lang, len(tokens) AS dl, count(*) OVER () AS n,
           avg(len(tokens)) OVER () AS avgdl, lower(unnest(tokens)) AS term
    FROM texts
), postings AS (
    SELECT doc_id, lang, dl, n, avgdl, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM occurrences WHERE term IN ('license', 'rights', 'rest')
    GROUP BY doc_id, lang, dl, n, avgdl, term
), scored AS (
    SELECT doc_id, round(sum(ln(1 + (n - df + 0.5)::DOUBLE / (df + 0.5)) * 2.2 * tf
                             / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))), 6) AS score
    FROM postings WHERE lang = 'en' GROUP BY doc_id
)
SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id)::INT AS rank, score
FROM scored QUALIFY rank <= 10
