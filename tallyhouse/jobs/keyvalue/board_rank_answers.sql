WITH {{keyvalue/cte_boards}}
SELECT seq, cache_key, member, rank
FROM (SELECT seq, cache_key, args[1] AS member FROM commands WHERE cmd = 'ZRANK' AND len(args) = 1)
LEFT JOIN boards USING (cache_key, member)
WHERE member IS NOT NULL
