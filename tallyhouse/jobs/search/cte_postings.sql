texts AS (
    SELECT product_id, field,
           [lower(token) FOR token IN regexp_extract_all(text, '[\p{L}\p{N}]+')] AS tokens
    FROM products UNPIVOT (text FOR field IN (product_name, description))
    WHERE len(tokens) > 0
), corpus AS (
    SELECT field, count(*) AS n, avg(len(tokens)) AS avgdl FROM texts GROUP BY field
), counted AS (
    SELECT field, term, product_id, count(*)::INT AS tf, list(pos ORDER BY pos) AS positions, dl,
           count(*) OVER (PARTITION BY field, term) AS df,
           (sum(count(*)) OVER (PARTITION BY field, term))::BIGINT AS ttf
    FROM (SELECT field, product_id, len(tokens)::INT AS dl, unnest(tokens) AS term,
                 (generate_subscripts(tokens, 1) - 1)::INT AS pos FROM texts)
    GROUP BY field, term, product_id, dl
), postings AS (
    SELECT *, ln(1 + (n - df + 0.5)::DOUBLE / (df + 0.5)) AS idf,
           idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS contribution
    FROM counted JOIN corpus USING (field)
)
