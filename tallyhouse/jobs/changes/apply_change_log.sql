WITH {{changes/cte_changes}}, replayed AS (FROM user_events), {{changes/cte_resulting_users}}
SELECT * FROM resulting_users
