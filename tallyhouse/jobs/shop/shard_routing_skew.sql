WITH routed AS (
    SELECT routing, ('0x' || md5(value::VARCHAR)[1:8])::BIGINT % 16 AS shard
    FROM shop_orders UNPIVOT (value FOR routing IN (order_id, user_id))
)
SELECT routing, shard::INT AS shard, count(*) AS row_count,
       count(*) * 16 / (SELECT count(*) FROM shop_orders) AS skew
FROM routed GROUP BY 1, 2
