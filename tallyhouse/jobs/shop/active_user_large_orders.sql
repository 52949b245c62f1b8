SELECT order_id, username, total_amount
FROM shop_orders JOIN app_users u USING (user_id)
WHERE u.status = 'active' AND total_amount > 100
