SELECT DISTINCT ON (user_id) user_id, order_id, order_date, total_amount
FROM shop_orders
ORDER BY user_id, order_date DESC NULLS LAST, order_id DESC
