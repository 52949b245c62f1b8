SELECT price_range, count(item_id) AS item_count,
       coalesce(sum(unit_price::DECIMAL(20, 2) * quantity), 0)::DECIMAL(30, 2) AS revenue,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM (VALUES ('*-100', NULL, 100), ('100-500', 100, 500), ('500-1500', 500, 1500),
             ('*-1500', NULL, 1500), ('1500-*', 1500, NULL), ('100000-*', 100000, NULL))
         ranges(price_range, lo, hi)
LEFT JOIN order_items ON (lo IS NULL OR unit_price >= lo) AND (hi IS NULL OR unit_price < hi)
GROUP BY price_range
