WITH users AS (
    SELECT user_id,
           CASE WHEN status NOT IN ('active', 'inactive', 'suspended') THEN 'bad_status'
                WHEN age NOT BETWEEN 0 AND 255 THEN 'out_of_range'
                ELSE 'loaded' END AS outcome
    FROM app_users
), judged_orders AS (
    SELECT order_id,
           CASE WHEN status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
                    THEN 'bad_status'
                WHEN user_id NOT IN (SELECT user_id FROM users WHERE outcome = 'loaded')
                    THEN 'orphan'
                ELSE 'loaded' END AS outcome
    FROM shop_orders
), outcomes AS (
    SELECT 'app_users' AS table_name, outcome FROM users
    UNION ALL
    SELECT 'shop_orders', outcome FROM judged_orders
    UNION ALL
    SELECT 'products', if(stock_quantity < 0, 'out_of_range', 'loaded') FROM products
    UNION ALL
    SELECT 'order_items',
           CASE WHEN quantity NOT BETWEEN 0 AND 65535 THEN 'out_of_range'
                WHEN order_id NOT IN (SELECT order_id FROM judged_orders WHERE outcome = 'loaded')
                    THEN 'orphan'
                ELSE 'loaded' END
    FROM order_items
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
