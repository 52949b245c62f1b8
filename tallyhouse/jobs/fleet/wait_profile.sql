SELECT wait_event, row_number() OVER (ORDER BY sum(wait_us) DESC, wait_event)::INT AS rank,
       count(*) AS wait_count, round(sum(wait_us)::BIGINT * 0.001, 2)::DECIMAL(24, 2) AS total_ms,
       round((sum(wait_us) // count(*))::BIGINT * 0.001, 2)::DECIMAL(24, 2) AS avg_ms
FROM statement_log WHERE wait_event IS NOT NULL AND wait_us IS NOT NULL
GROUP BY wait_event QUALIFY rank <= 10
