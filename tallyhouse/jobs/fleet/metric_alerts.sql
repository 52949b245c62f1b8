WITH samples AS (
    SELECT DISTINCT * FROM server_stats
), steps AS (
    SELECT host, ts, docs_indexed::HUGEINT - lag(docs_indexed) OVER history AS growth,
           epoch_us(ts) - epoch_us(lag(ts) OVER history) AS elapsed
    FROM samples WHERE docs_indexed IS NOT NULL WINDOW history AS (PARTITION BY host ORDER BY ts)
), rates AS (
    SELECT host, ts, growth * lag(elapsed) OVER history AS own,
           lag(growth) OVER history * elapsed AS earlier
    FROM steps WINDOW history AS (PARTITION BY host ORDER BY ts)
), gauges AS (
    SELECT host, ts, unnest(['heap_pct', 'disk_pct', 'pending_tasks']) AS metric,
           unnest([heap_pct, disk_pct, pending_tasks]) AS reading,
           unnest([75, 80, 10]) AS warning, unnest([85, 90, 50]) AS critical
    FROM samples
)
SELECT host, ts, metric, if(reading > critical, 'critical', 'warning') AS severity, reading
FROM gauges WHERE reading > warning AND NOT isnan(reading)
UNION ALL
SELECT host, ts, 'health', if(health = 'red', 'critical', 'warning'), NULL
FROM samples WHERE health IN ('yellow', 'red')
UNION ALL
SELECT host, ts, 'rate_drop', if(2 * own < earlier, 'critical', 'warning'),
       100 * (1 - own / earlier)
FROM rates WHERE own >= 0 AND earlier > 0 AND 5 * own < 4 * earlier
