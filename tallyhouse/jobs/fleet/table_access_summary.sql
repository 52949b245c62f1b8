SELECT table_name, index_name, count(*) AS total_ops, count(*) FILTER (op = 'select') AS read_count,
       count(*) FILTER (op IN ('insert', 'update', 'delete')) AS write_count,
       count(*) FILTER (op = 'insert') AS insert_count,
       count(*) FILTER (op = 'update') AS update_count,
       count(*) FILTER (op = 'delete') AS delete_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS table_pct
FROM statement_log WHERE table_name IS NOT NULL GROUP BY table_name, index_name
