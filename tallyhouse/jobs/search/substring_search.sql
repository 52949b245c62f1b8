SELECT search_id, product_id, strpos(description, query_text)::INT AS first_pos
FROM saved_searches JOIN products ON contains(description, query_text)
WHERE kind = 'substring'
