WITH {{changes/cte_changes}}, ranged AS (
    SELECT *, lead(seq) OVER life AS valid_to_seq, lead(ts) OVER life AS valid_to
    FROM user_events WINDOW life AS (PARTITION BY user_id ORDER BY seq NULLS FIRST)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq NULLS FIRST) AS version_no,
       new_row.*, seq AS valid_from_seq, valid_to_seq, ts AS valid_from, valid_to
FROM ranged WHERE op <> 'delete'
