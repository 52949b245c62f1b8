WITH {{changes/cte_changes}}, names AS (
    SELECT row_id AS user_id, if(op = 'delete', NULL, new_row.username) AS name
    FROM changes WHERE table_name = 'app_users'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq DESC) = 1
)
SELECT order_id, user_id, stored.customer_name AS old_customer_name, name AS customer_name,
       total, items
FROM ({{shop/denormalize_order_documents}}) AS stored
JOIN shop_orders USING (order_id) JOIN names USING (user_id)
WHERE stored.customer_name IS DISTINCT FROM name
