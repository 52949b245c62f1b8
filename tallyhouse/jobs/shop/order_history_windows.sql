SELECT order_id, user_id, row_number() OVER history AS order_no,
       lag(total_amount) OVER history AS previous_amount,
       lead(order_date) OVER history AS next_order_date,
       (avg(total_amount) OVER (history ROWS 2 PRECEDING))::DOUBLE AS moving_avg
FROM shop_orders
WINDOW history AS (PARTITION BY user_id ORDER BY order_date NULLS LAST, order_id)
