WITH {{keyvalue/cte_commands}}
SELECT cache_key,
       (row_number() OVER (PARTITION BY cache_key ORDER BY seq DESC, place DESC) - 1)::INT AS pos,
       value
FROM (SELECT cache_key, seq, unnest(args) AS value, generate_subscripts(args, 1) AS place
      FROM undeleted WHERE cmd = 'LPUSH')
WHERE value IS NOT NULL QUALIFY pos < 5
