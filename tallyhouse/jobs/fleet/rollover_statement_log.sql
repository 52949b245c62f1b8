WITH placed AS (
    SELECT ts, (ts AT TIME ZONE 'UTC')::DATE AS log_date,
           (row_number() OVER (PARTITION BY log_date ORDER BY ts, entry_id) - 1) // 100 AS chunk
    FROM statement_log
)
SELECT row_number() OVER (ORDER BY log_date, chunk) AS generation, log_date, count(*) AS row_count,
       min(ts) AS first_ts, max(ts) AS last_ts, generation = count(*) OVER () AS is_write_target
FROM placed GROUP BY log_date, chunk
