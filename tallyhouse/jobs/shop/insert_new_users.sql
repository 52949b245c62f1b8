WITH {{shop/cte_forms}}, winners AS (
    SELECT * FROM forms WHERE username IS NOT NULL AND email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY ts, log_id) = 1
)
SELECT (SELECT coalesce(max(user_id), 0) FROM app_users)
           + row_number() OVER (ORDER BY ts, log_id) AS user_id,
       username, email, coalesce(status, 'active') AS status, age, country_code,
       TIMESTAMPTZ '2026-02-01 00:00:00+00' AS created_at
FROM winners ANTI JOIN app_users USING (username)
