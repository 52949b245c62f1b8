WITH periods AS (
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS log_date, count(*) AS row_count
    FROM statement_log GROUP BY ALL
)
SELECT log_date, (DATE '2026-01-31' - log_date)::INT AS age_days,
       CASE WHEN age_days < 2 THEN 'hot' WHEN age_days < 7 THEN 'warm'
            WHEN age_days < 90 THEN 'cold' ELSE 'expired' END AS tier,
       row_count, if(tier = 'expired', 0, row_count) AS kept_rows
FROM periods
