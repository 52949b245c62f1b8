WITH nested AS (
    SELECT user_id,
           list({order_id: order_id, total: total_amount, order_date: order_date}
                ORDER BY order_date DESC NULLS LAST, order_id DESC) AS newest_first
    FROM shop_orders GROUP BY user_id
)
SELECT user_id, username, coalesce(newest_first[1:5], []) AS recent_orders
FROM app_users LEFT JOIN nested USING (user_id)
