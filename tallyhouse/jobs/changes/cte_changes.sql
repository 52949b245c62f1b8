changes AS (
    SELECT DISTINCT * FROM change_log
    WHERE op IN ('insert', 'update', 'delete') AND row_id IS NOT NULL AND table_name IS NOT NULL
), user_events AS (
    SELECT row_id AS user_id, * FROM changes WHERE table_name = 'app_users'
    UNION ALL BY NAME
    SELECT user_id, 'export' AS op,
           struct_pack(username, email, status, age, country_code) AS new_row
    FROM app_users
)
