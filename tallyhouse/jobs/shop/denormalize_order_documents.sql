WITH nested AS (
    SELECT order_id,
           list({item_id: item_id, product: product_name, qty: quantity, price: unit_price}
                ORDER BY item_id) AS items
    FROM order_items LEFT JOIN products USING (product_id)
    GROUP BY order_id
)
SELECT order_id, username AS customer_name, total_amount AS total, coalesce(items, []) AS items
FROM shop_orders LEFT JOIN app_users USING (user_id) LEFT JOIN nested USING (order_id)
WHERE coalesce(len(nested.items), 0) <= 10000
