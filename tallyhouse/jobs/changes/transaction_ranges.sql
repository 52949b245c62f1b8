WITH runs AS (
    SELECT origin, min(txn) AS first_txn, max(txn) AS last_txn
    FROM (SELECT origin, txn, txn - dense_rank() OVER (PARTITION BY origin ORDER BY txn) AS island
          FROM change_log)
    GROUP BY origin, island
), stretches AS (
    SELECT *, 'run' AS kind FROM runs
    UNION ALL
    SELECT origin, last_txn + 1, lead(first_txn) OVER (PARTITION BY origin ORDER BY first_txn) - 1,
           'gap'
    FROM runs
)
SELECT *, last_txn - first_txn + 1 AS txn_count FROM stretches WHERE last_txn IS NOT NULL
