WITH {{keyvalue/cte_set_members}}, operands AS (
    SELECT seq, cmd, cache_key, len(args) + 1 AS operand_count,
           unnest(list_prepend(cache_key, args)) AS set_key, unnest(range(len(args) + 1)) AS place
    FROM commands WHERE cmd IN ('SINTER', 'SUNION', 'SDIFF')
)
SELECT seq, member, cmd AS operation, cache_key
FROM operands JOIN set_members USING (set_key)
GROUP BY seq, member, cmd, cache_key, operand_count
HAVING CASE cmd WHEN 'SINTER' THEN count(*) = operand_count WHEN 'SDIFF' THEN max(place) = 0
                ELSE true END
