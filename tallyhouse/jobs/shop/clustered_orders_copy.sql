SELECT order_id, user_id, order_date, total_amount,
       row_number() OVER (ORDER BY order_date, order_id) AS position
FROM shop_orders
WHERE status = 'delivered' AND year(order_date AT TIME ZONE 'UTC') = 2025
