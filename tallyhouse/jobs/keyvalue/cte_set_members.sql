{{keyvalue/cte_commands}}, set_members AS (
    SELECT DISTINCT cache_key AS set_key, unnest([a FOR a IN args IF a IS NOT NULL]) AS member
    FROM undeleted WHERE cmd = 'SADD'
)
