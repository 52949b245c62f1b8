SELECT user_id, username, sum(total_amount)::DECIMAL(20, 2) AS spend,
       rank() OVER (ORDER BY sum(total_amount) DESC) AS spend_rank
FROM app_users JOIN shop_orders USING (user_id)
GROUP BY user_id, username
