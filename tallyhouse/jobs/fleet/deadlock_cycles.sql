WITH RECURSIVE {{fleet/cte_lock_pairs}}, waits AS (
    SELECT DISTINCT host, ts, blocked_pid AS src, blocking_pid AS dst
    FROM lock_pairs WHERE blocking_granted
), reaches AS (
    SELECT * FROM waits
    UNION
    SELECT host, ts, r.src, w.dst FROM reaches r JOIN waits w USING (host, ts) WHERE r.dst = w.src
)
SELECT host, ts, there.src AS pid, min(there.dst) AS deadlock_pid, count(*)::INT AS session_count
FROM reaches there JOIN reaches back USING (host, ts)
WHERE there.src = back.dst AND there.dst = back.src GROUP BY ALL
