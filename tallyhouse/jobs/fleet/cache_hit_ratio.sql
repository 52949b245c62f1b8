WITH deltas AS (
    SELECT *, read_requests - lag(read_requests) OVER history AS more_requests,
           disk_reads - lag(disk_reads) OVER history AS more_reads
    FROM (SELECT DISTINCT host, ts, read_requests, disk_reads FROM server_stats)
    WHERE read_requests IS NOT NULL AND disk_reads IS NOT NULL
    WINDOW history AS (PARTITION BY host ORDER BY ts)
), intervals AS (
    SELECT host, ts, more_requests < 0 OR more_reads < 0 AS was_reset,
           if(was_reset, read_requests, more_requests) AS requests,
           if(was_reset, disk_reads, more_reads) AS misses
    FROM deltas WHERE more_requests IS NOT NULL
)
SELECT host, ts, requests, misses, was_reset,
       round((100000 * (requests - misses) // nullif(requests, 0)) * 0.001, 2)::DECIMAL(24, 2)
           AS hit_pct,
       100 * misses / nullif(requests, 0) >= 1 AS below_target
FROM intervals
