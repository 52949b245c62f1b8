{{keyvalue/cte_commands}}, score_writes AS (
    SELECT cache_key, seq, args, unnest(range(1, len(args), 2)) AS place
    FROM undeleted
    WHERE cmd = 'ZADD' AND len(args) % 2 = 0 AND list_count(args) = len(args)
      AND list_bool_and([regexp_full_match(args[i], '-?[0-9]+(\.[0-9]+)?')
                         FOR i IN range(1, len(args), 2)])
), scores AS (
    SELECT cache_key, args[place + 1] AS member,
           last(args[place] ORDER BY seq, place)::DOUBLE AS score
    FROM score_writes GROUP BY ALL
), boards AS (
    SELECT *, row_number() OVER (PARTITION BY cache_key ORDER BY score, member) - 1 AS rank,
           row_number() OVER (PARTITION BY cache_key ORDER BY score DESC, member DESC) - 1
               AS reverse_rank
    FROM scores
)
