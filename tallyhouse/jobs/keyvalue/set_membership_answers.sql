WITH {{keyvalue/cte_set_members}}
SELECT seq, cache_key, args[1] AS member,
       EXISTS (FROM set_members s WHERE set_key = cache_key AND s.member = args[1]) AS is_member
FROM commands WHERE cmd = 'SISMEMBER' AND len(args) = 1 AND args[1] IS NOT NULL
