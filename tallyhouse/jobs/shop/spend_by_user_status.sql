SELECT u.status, count(order_id) AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS total_spend,
       100 * sum(total_amount)::DOUBLE
           / (SELECT nullif(sum(total_amount), 0) FROM shop_orders) AS spend_pct
FROM app_users u LEFT JOIN shop_orders USING (user_id)
GROUP BY u.status HAVING sum(total_amount) > 100
