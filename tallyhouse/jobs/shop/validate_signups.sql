WITH {{shop/cte_forms}}, findings AS (
    SELECT log_id, unnest([
        CASE WHEN username IS NULL THEN 'username_null' END,
        CASE WHEN email IS NULL THEN 'email_null' END,
        CASE WHEN length(username) > 50 THEN 'username_length' END,
        CASE WHEN length(email) > 100 THEN 'email_length' END,
        CASE WHEN length(country_code) > 2 THEN 'country_length' END,
        CASE WHEN status NOT IN ('active', 'inactive', 'suspended') THEN 'status_enum' END,
        CASE WHEN age NOT BETWEEN 0 AND 255 THEN 'age_range' END,
        CASE WHEN username IN (SELECT username FROM app_users) THEN 'username_taken' END,
        CASE WHEN count(username) OVER (PARTITION BY username) > 1 THEN 'username_repeated' END
    ]) AS rule
    FROM forms
)
SELECT * FROM findings WHERE rule IS NOT NULL
