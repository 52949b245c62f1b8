WITH listed AS (
    SELECT host, 'type' AS breakdown, page_type, NULL AS table_name, NULL AS index_name, is_dirty
    FROM buffer_pages
    UNION ALL
    SELECT host, 'table', NULL, table_name, NULL, is_dirty
    FROM buffer_pages WHERE table_name IS NOT NULL
    UNION ALL
    SELECT host, 'index', NULL, table_name, index_name, is_dirty
    FROM buffer_pages WHERE table_name IS NOT NULL AND index_name IS NOT NULL
), counted AS (
    SELECT * EXCLUDE (is_dirty), count(*) AS page_count, count(*) FILTER (is_dirty) AS dirty_pages
    FROM listed GROUP BY ALL
)
SELECT counted.*, ((page_count * 3200 + 1024) // 2048 * 0.01)::DECIMAL(20, 2) AS size_mb,
       ((page_count * 20000 + pool) // (2 * pool) * 0.01)::DECIMAL(5, 2) AS pool_pct
FROM counted JOIN (SELECT host, count(*) AS pool FROM buffer_pages GROUP BY host) USING (host)
