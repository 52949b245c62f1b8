WITH {{changes/cte_changes}}, chained AS (
    SELECT *, lag(seq) OVER w AS previous_seq, lag(new_row) OVER w AS met,
           coalesce(lag(op) OVER w <> 'delete', false) AS meets_row
    FROM user_events WINDOW w AS (PARTITION BY user_id ORDER BY seq NULLS FIRST)
), judged AS (
    SELECT *, [name FOR name IN [
               if(met.username IS DISTINCT FROM old_row.username, 'username', NULL),
               if(met.email IS DISTINCT FROM old_row.email, 'email', NULL),
               if(met.status IS DISTINCT FROM old_row.status, 'status', NULL),
               if(met.age IS DISTINCT FROM old_row.age, 'age', NULL),
               if(met.country_code IS DISTINCT FROM old_row.country_code, 'country_code', NULL)
           ] IF name IS NOT NULL AND meets_row AND op <> 'insert'] AS differing_columns,
           CASE WHEN op = 'insert' THEN if(meets_row, 'duplicate_key', NULL)
                WHEN NOT meets_row THEN 'missing_row'
                WHEN len(differing_columns) > 0 THEN 'stale_image' END AS conflict
    FROM chained WHERE op <> 'export'
)
SELECT seq, origin, txn, user_id, op, conflict, previous_seq, differing_columns
FROM judged WHERE conflict IS NOT NULL
