forms AS (
    SELECT DISTINCT log_id, ts, signup.username AS username, signup.email AS email,
           signup.status AS status, signup.age AS age, signup.country_code AS country_code
    FROM activity_log WHERE activity_type = 'signup'
)
