WITH {{changes/cte_changes}}, replayed AS (FROM user_events), {{changes/cte_resulting_users}},
cells AS (
    SELECT side, user_id,
           unnest(['username', 'email', 'status', 'age', 'country_code']) AS column_name,
           unnest([username, email, status, age::VARCHAR, country_code]) AS value
    FROM (SELECT 'old' AS side, * FROM app_users
          UNION ALL BY NAME SELECT 'new' AS side, * FROM resulting_users)
)
SELECT user_id, column_name,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.value AS old_value, n.value AS new_value
FROM (FROM cells WHERE side = 'old') o
FULL JOIN (FROM cells WHERE side = 'new') n USING (user_id, column_name)
WHERE change_kind <> 'changed' OR o.value IS DISTINCT FROM n.value
