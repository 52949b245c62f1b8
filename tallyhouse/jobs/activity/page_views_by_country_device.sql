SELECT date_trunc('month', activity_date)::DATE AS month_start, country_code, device_type,
       count(DISTINCT log_id) AS view_count, count(DISTINCT user_id) AS user_count
FROM activity_log WHERE activity_type = 'view' GROUP BY ALL
