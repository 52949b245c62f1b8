WITH {{changes/cte_changes}}, replayed AS (
    FROM user_events e
    WHERE op = 'export' OR EXISTS (
        FROM change_log c WHERE c.op = 'commit' AND c.origin = e.origin AND c.txn = e.txn
                            AND c.ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
), {{changes/cte_resulting_users}}
SELECT * FROM resulting_users
