WITH {{shop/cte_forms}}
SELECT log_id, user_id, u.email, u.email = f.email AS same_case
FROM forms f JOIN app_users u ON lower(f.email) = lower(u.email)
