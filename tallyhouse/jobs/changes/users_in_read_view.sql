WITH {{changes/cte_changes}}, begun AS (
    SELECT origin, txn, bool_or(op = 'commit') AS is_done, min(ts) AS began_at
    FROM change_log WHERE ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ALL
), seen AS (
    FROM begun WHERE is_done
    UNION ALL (FROM begun WHERE NOT is_done ORDER BY began_at, origin, txn LIMIT 1)
), replayed AS (
    FROM user_events e
    WHERE op = 'export' OR EXISTS (FROM seen s WHERE s.origin = e.origin AND s.txn = e.txn)
), {{changes/cte_resulting_users}}
SELECT * FROM resulting_users
