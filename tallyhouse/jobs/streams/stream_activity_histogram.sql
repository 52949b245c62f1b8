SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, activity_type,
       count(*) AS event_count, coalesce(sum(points), 0)::BIGINT AS total_points
FROM (SELECT DISTINCT * FROM activity_log)
WHERE received_at <= window_start + INTERVAL 2 HOUR
GROUP BY ALL
