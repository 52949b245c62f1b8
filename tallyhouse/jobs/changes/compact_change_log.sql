WITH {{changes/cte_changes}}, merged AS (
    SELECT table_name, row_id, first(op ORDER BY seq) <> 'insert' AS was_there,
           last(op ORDER BY seq) <> 'delete' AS is_there, first(old_row ORDER BY seq) AS o,
           last(new_row ORDER BY seq) AS n, max(seq) AS last_seq, count(*) AS change_count
    FROM changes GROUP BY ALL
)
SELECT table_name, row_id,
       CASE WHEN NOT was_there THEN 'insert' WHEN NOT is_there THEN 'delete'
            ELSE 'update' END AS op,
       if(was_there, o, NULL) AS old_row, if(is_there, n, NULL) AS new_row, last_seq, change_count
FROM merged
WHERE was_there <> is_there
   OR was_there AND (o.username, o.email, o.status, o.age, o.country_code)
                    IS DISTINCT FROM (n.username, n.email, n.status, n.age, n.country_code)
