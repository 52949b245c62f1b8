WITH transactions AS (
    SELECT origin, txn, min(ts) AS began_at, min(ts) FILTER (op = 'commit') AS committed_at,
           count(DISTINCT seq) FILTER (op <> 'commit') AS change_count
    FROM change_log WHERE ts <= TIMESTAMPTZ '2026-02-01 00:00:00+00' GROUP BY origin, txn
)
SELECT *, (epoch_us(coalesce(committed_at, TIMESTAMPTZ '2026-02-01 00:00:00+00'))
           - epoch_us(began_at)) / 1e6 AS open_seconds
FROM transactions WHERE open_seconds > 60
