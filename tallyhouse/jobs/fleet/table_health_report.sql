WITH latest AS (
    SELECT host, unnest(arg_max(table_stats, ts), recursive := true)
    FROM server_stats WHERE table_stats IS NOT NULL GROUP BY host
), filled AS (
    SELECT *, coalesce(seq_scan > 0 AND seq_tup_read IS NOT NULL, false) AS is_scanned
    FROM latest WHERE n_live_tup > 0
)
SELECT host, table_name, n_live_tup, n_dead_tup, seq_tup_read,
       round((100000 * n_dead_tup // n_live_tup) * 0.001, 2)::DECIMAL(24, 2) AS bloat_pct,
       n_dead_tup > 0.2 * n_live_tup AS needs_cleanup,
       if(is_scanned, rank() OVER (PARTITION BY host, is_scanned ORDER BY seq_tup_read DESC),
          NULL)::INT AS scan_rank
FROM filled
