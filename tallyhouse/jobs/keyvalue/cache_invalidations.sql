WITH {{keyvalue/cte_commands}}, writes AS (
    FROM commands WHERE cmd IN ('SET', 'INCR', 'DECR', 'CAPINCR', 'EXPIRE', 'DEL', 'UNLINK',
                                'DELIFEQ', 'HSET', 'HINCRBY')
)
SELECT r.seq, r.cache_key, r.client_id, w.seq AS write_seq, w.client_id AS writer_id,
       epoch_us(w.ts) - epoch_us(r.ts) AS fresh_us
FROM commands r ASOF LEFT JOIN writes w ON r.cache_key = w.cache_key AND r.seq < w.seq
WHERE r.cmd IN ('GET', 'HGET', 'HGETALL')
