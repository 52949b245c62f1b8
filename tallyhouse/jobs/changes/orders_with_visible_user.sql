WITH {{changes/cte_changes}}, dated AS (
    SELECT e.*, c.ts AS committed_at
    FROM user_events e
    LEFT JOIN change_log c ON c.op = 'commit' AND c.origin = e.origin AND c.txn = e.txn
)
SELECT order_id, o.user_id, seq AS version_seq, coalesce(op <> 'delete', false) AS user_exists,
       if(user_exists, new_row.status, NULL) AS status,
       if(user_exists, new_row.country_code, NULL) AS country_code
FROM shop_orders o
LEFT JOIN dated d ON d.user_id = o.user_id AND (op = 'export' OR committed_at <= order_date)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC NULLS LAST) = 1
