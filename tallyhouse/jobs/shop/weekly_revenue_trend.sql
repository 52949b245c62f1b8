WITH items AS (
    SELECT date_trunc('week', order_date AT TIME ZONE 'UTC')::DATE AS week_start,
           unit_price::DECIMAL(20, 2) * quantity AS paid
    FROM order_items JOIN shop_orders USING (order_id)
), calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM items
), weeks AS (
    SELECT week_start, count(paid) AS item_count, coalesce(sum(paid), 0)::DECIMAL(30, 2) AS revenue
    FROM calendar LEFT JOIN items USING (week_start) GROUP BY week_start
)
SELECT *, (revenue - lag(revenue) OVER (ORDER BY week_start))::DECIMAL(30, 2) AS revenue_change,
       (avg(revenue) OVER (ORDER BY week_start ROWS 3 PRECEDING))::DOUBLE AS moving_avg,
       row_number() OVER (ORDER BY revenue DESC, week_start)::INT AS revenue_rank
FROM weeks
