SELECT order_id, user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY order_date DESC NULLS LAST, order_id DESC) AS position,
       order_date, total_amount, status, count(item_id) AS item_count,
       string_agg(product_id::VARCHAR, ',' ORDER BY item_id) AS product_ids
FROM shop_orders LEFT JOIN order_items USING (order_id)
GROUP BY order_id, user_id, order_date, total_amount, status
