WITH {{shop/cte_forms}}, winners AS (
    SELECT *, TIMESTAMPTZ '2026-02-01 00:00:00+00' AS stamp
    FROM forms WHERE username IS NOT NULL AND email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY ts DESC, log_id DESC) = 1
)
SELECT user_id, username, email, age, status, created_at, updated_at, 'kept' AS action
FROM app_users ANTI JOIN winners USING (username)
UNION ALL
SELECT user_id, username, w.email, w.age, u.status, created_at, stamp, 'updated'
FROM app_users u JOIN winners w USING (username)
UNION ALL
SELECT (SELECT coalesce(max(user_id), 0) FROM app_users) + row_number() OVER (ORDER BY ts, log_id),
       username, email, age, 'active', stamp, stamp, 'inserted'
FROM winners ANTI JOIN app_users USING (username)
