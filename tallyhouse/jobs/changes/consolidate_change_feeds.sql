WITH {{changes/cte_changes}}
SELECT seq, row_number() OVER (ORDER BY ts, origin, seq) AS position, origin, txn, ts, op, row_id
FROM changes WHERE table_name = 'app_users'
