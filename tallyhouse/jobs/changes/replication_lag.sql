WITH {{changes/cte_executed}}, samples AS (
    SELECT host, ts, origin, max(hi) AS applied_txn FROM executed GROUP BY ALL
)
SELECT host, ts, s.origin, applied_txn, max(txn) AS source_txn,
       greatest(max(txn) - applied_txn, 0) AS txns_behind,
       coalesce(epoch_us(ts) - epoch_us(min(committed_at) FILTER (txn > applied_txn)), 0) / 1e6
           AS seconds_behind
FROM samples s LEFT JOIN commits c ON c.origin = s.origin AND committed_at <= ts
GROUP BY host, ts, s.origin, applied_txn
