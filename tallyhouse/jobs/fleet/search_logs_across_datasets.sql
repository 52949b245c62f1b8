SELECT entry_id,
       CASE WHEN op = 'select' THEN 'logs-reads'
            WHEN op IN ('insert', 'update', 'delete') THEN 'logs-writes'
            ELSE 'logs-other' END AS dataset,
       host, ts, message, row_number() OVER (ORDER BY ts DESC, entry_id) AS position
FROM statement_log
WHERE ts >= TIMESTAMPTZ '2026-01-31 23:00:00+00' AND log_level = 'error'
  AND list_has_any(regexp_extract_all(lower(message), '[\p{L}\p{N}]+'), ['connection', 'timeout'])
