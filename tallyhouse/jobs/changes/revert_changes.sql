WITH {{changes/cte_changes}}, replayed AS (FROM user_events), {{changes/cte_resulting_users}},
first_undone AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS undone_changes
    FROM user_events WHERE ts > TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1
)
SELECT user_id, old_row.*, undone_changes FROM first_undone WHERE op <> 'insert'
UNION ALL
SELECT * EXCLUDE (last_seq), 0 FROM resulting_users ANTI JOIN first_undone USING (user_id)
