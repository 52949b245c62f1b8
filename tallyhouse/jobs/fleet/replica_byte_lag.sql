WITH {{fleet/cte_positions}}, gaps AS (
    SELECT r.host, r.ts, r.source_host, s.ts AS source_ts,
           [if(s.written < own, 0, s.written - own)::DECIMAL(20, 0)
            FOR own IN [r.written, r.flushed, r.replayed]] AS behind
    FROM positions r
    LEFT JOIN positions s ON s.host = r.source_host AND s.ts <= r.ts AND s.written IS NOT NULL
    WHERE r.source_host IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.host, r.ts ORDER BY s.ts DESC) = 1
)
SELECT host, ts, source_host, source_ts, behind[1] AS write_lag_bytes,
       behind[2] AS flush_lag_bytes, behind[3] AS replay_lag_bytes,
       behind[1] > 1073741824 AS beyond_kept_log
FROM gaps
