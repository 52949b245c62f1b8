SELECT user_id, username, email, count(order_id) AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_spent,
       max(order_date) AS last_order_date
FROM app_users LEFT JOIN shop_orders USING (user_id)
GROUP BY ALL
