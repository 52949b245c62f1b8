WITH indexes AS (
    SELECT host, unnest(arg_max(index_stats, ts), recursive := true)
    FROM server_stats WHERE index_stats IS NOT NULL GROUP BY host
), scaled AS (
    SELECT *, len([p FOR p IN [1, 2, 3, 4] IF size_bytes >= 10 * pow(1024, p)]) AS magnitude
    FROM indexes WHERE idx_scan = 0 AND NOT is_unique
)
SELECT host, table_name, index_name, size_bytes,
       round(size_bytes / pow(1024, magnitude))::BIGINT || ' '
           || ['bytes', 'kB', 'MB', 'GB', 'TB'][magnitude + 1] AS size_text
FROM scaled
