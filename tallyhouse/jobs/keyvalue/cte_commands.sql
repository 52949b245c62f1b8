commands AS (
    SELECT * REPLACE (upper(cmd) AS cmd) FROM command_log
), undeleted AS (
    SELECT * FROM commands
    QUALIFY NOT bool_or(cmd IN ('DEL', 'UNLINK')) OVER (PARTITION BY cache_key ORDER BY seq DESC)
)
