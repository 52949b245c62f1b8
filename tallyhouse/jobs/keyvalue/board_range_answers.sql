WITH {{keyvalue/cte_boards}}, requests AS (
    SELECT seq, cache_key, [a::BIGINT FOR a IN args IF regexp_full_match(a, '-?[0-9]{1,18}')] AS span
    FROM commands WHERE cmd = 'ZREVRANGE' AND len(args) = 2
)
SELECT seq, cache_key, reverse_rank, member, score
FROM requests JOIN boards USING (cache_key)
WHERE if(span[1] < 0, -1 - rank, reverse_rank) >= span[1]
  AND if(span[2] < 0, -1 - rank, reverse_rank) <= span[2]
