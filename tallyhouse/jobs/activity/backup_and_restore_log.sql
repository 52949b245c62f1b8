WITH months AS (
    SELECT date_trunc('month', activity_date)::DATE AS month_start,
           count(*) FILTER (received_at < TIMESTAMPTZ '2025-12-15 00:00:00+00') AS first_rows,
           count(*) AS second_rows
    FROM activity_log GROUP BY ALL
)
SELECT *, CASE first_rows WHEN 0 THEN 'new' WHEN second_rows THEN 'reused'
                          ELSE 'changed' END AS action,
       if(year(month_start) = 2025, first_rows, 0) AS restored_rows
FROM months
