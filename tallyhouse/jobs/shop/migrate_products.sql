SELECT product_id, product_name, category, (price * 100)::BIGINT AS price_cents,
       coalesce(stock_quantity, 0) > 0 AS in_stock
FROM products
