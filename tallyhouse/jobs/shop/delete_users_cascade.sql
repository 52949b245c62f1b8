WITH gone AS (SELECT user_id FROM app_users WHERE status = 'suspended')
SELECT 'app_users' AS table_name, user_id AS row_id, user_id FROM gone
UNION ALL
SELECT 'shop_orders', order_id, user_id FROM shop_orders JOIN gone USING (user_id)
UNION ALL
SELECT 'order_items', item_id, user_id
FROM order_items JOIN shop_orders USING (order_id) JOIN gone USING (user_id)
