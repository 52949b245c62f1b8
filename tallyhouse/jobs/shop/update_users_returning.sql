SELECT user_id, username, age::BIGINT AS old_age, age::BIGINT + 1 AS age,
       TIMESTAMPTZ '2026-02-01 00:00:00+00' AS updated_at
FROM app_users WHERE status = 'active'
