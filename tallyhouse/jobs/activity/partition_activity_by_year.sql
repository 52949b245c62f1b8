SELECT if(year(activity_date) > 2025, 'p_future', 'p' || greatest(year(activity_date), 2022))
           AS partition_name,
       activity_type, count(*) AS row_count, coalesce(sum(points), 0)::BIGINT AS total_points,
       min(activity_date) AS first_date, max(activity_date) AS last_date
FROM (SELECT DISTINCT * FROM activity_log) GROUP BY ALL
