WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE (user_id, updated_at, home))::VARCHAR FROM app_users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, distinct_count / row_count AS selectivity,
       CASE WHEN selectivity > 0.1 THEN 'good' WHEN selectivity < 0.01 THEN 'poor'
            ELSE 'fair' END AS verdict
FROM cells GROUP BY column_name
