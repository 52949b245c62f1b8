WITH {{shop/cte_forms}}
SELECT log_id, user_id, f.username AS requested, u.username
FROM forms f JOIN app_users u ON strip_accents(lower(f.username)) = strip_accents(lower(u.username))
