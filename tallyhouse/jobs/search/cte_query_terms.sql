query_terms AS (
    SELECT DISTINCT search_id, kind, clause,
           lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}]+'))) AS term
    FROM saved_searches UNPIVOT (text FOR clause IN (query_text, should_text, must_not_text))
    WHERE kind = 'bool' OR clause = 'query_text'
)
