SELECT user_id, date_trunc('month', activity_date)::DATE AS month_start,
       count(*) AS purchase_count, sum(points)::BIGINT AS total_points
FROM (SELECT DISTINCT * FROM activity_log WHERE activity_type = 'purchase')
GROUP BY ALL
