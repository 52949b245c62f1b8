SELECT entry_id, host, ts, sql_text, elapsed_us,
       CASE WHEN elapsed_us > 10000000 THEN 'warn' WHEN elapsed_us > 5000000 THEN 'info'
            ELSE 'slow' END AS severity
FROM statement_log WHERE elapsed_us > 500000
