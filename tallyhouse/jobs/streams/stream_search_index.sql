WITH {{documents/cte_writes}}
SELECT dataset, term, count(DISTINCT (file_id, line_no)) AS df, count(*) AS ttf
FROM (SELECT *, lower(unnest(regexp_extract_all(content ->> '$.description', '[\p{L}\p{N}]+')))
                    AS term
      FROM writes WHERE is_live AND json_type(content, '$.description') = 'VARCHAR')
GROUP BY ALL
