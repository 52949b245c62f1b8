WITH numbered AS (
    SELECT cache_key, row_number() OVER (ORDER BY cache_key) - 1 AS earlier
    FROM command_log WHERE cache_key LIKE '{user:%}:%' GROUP BY cache_key
)
SELECT k.cache_key, k.earlier // 100 + 1 AS page_no, (k.earlier % 100 + 1)::INT AS position,
       page_end.cache_key AS after_key
FROM numbered k LEFT JOIN numbered page_end ON page_end.earlier = k.earlier // 100 * 100 - 1
