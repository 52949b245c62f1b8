WITH {{changes/cte_executed}}, replicas AS (
    SELECT host, origin, list({lo: lo, hi: hi}) AS applied
    FROM executed
    JOIN (SELECT host, max(ts) AS ts FROM server_stats WHERE executed_set IS NOT NULL GROUP BY host)
        USING (host, ts)
    GROUP BY ALL
), judged AS (
    SELECT host, origin,
           if(len([s FOR s IN applied IF txn BETWEEN s.lo AND s.hi]) = 0, txn, NULL) AS missing
    FROM replicas LEFT JOIN commits USING (origin)
)
SELECT host, origin, count(DISTINCT missing) AS missing_count, min(missing) AS first_missing,
       max(missing) AS last_missing, count(missing) = 0 AS is_complete
FROM judged GROUP BY ALL
