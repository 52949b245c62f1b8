SELECT cache_key, count(*) AS access_count, max(ts) AS last_access,
       min(age_us) // 1000000 AS idle_seconds, sum(pow(0.5, age_us / 3.6e9)) AS heat
FROM (SELECT *, epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(ts) AS age_us
      FROM command_log)
WHERE age_us >= 0 GROUP BY cache_key
