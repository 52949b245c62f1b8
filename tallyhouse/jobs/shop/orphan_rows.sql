SELECT 'shop_orders' AS table_name, order_id AS row_id, 'app_users' AS parent_table,
       user_id AS missing_id
FROM shop_orders ANTI JOIN app_users USING (user_id)
UNION ALL
SELECT 'order_items', item_id, 'shop_orders', order_id
FROM order_items ANTI JOIN shop_orders USING (order_id)
