WITH {{changes/cte_changes}}
SELECT seq, table_name, row_id, ts AS valid_from,
       lead(ts) OVER (PARTITION BY table_name, row_id ORDER BY seq) AS valid_to
FROM changes
QUALIFY op <> 'delete' AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-01-01 00:00:00+00')
