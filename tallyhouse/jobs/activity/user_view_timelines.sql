SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, log_id DESC)::INT AS position,
       log_id, page_url, ts
FROM (SELECT DISTINCT * FROM activity_log WHERE activity_type = 'view')
QUALIFY position <= 20
