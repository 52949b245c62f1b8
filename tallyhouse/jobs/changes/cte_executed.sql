entries AS (
    SELECT DISTINCT host, ts, unnest(string_split(executed_set, ',')) AS entry FROM server_stats
), spans AS (
    SELECT host, ts, entry, split_part(entry, ':', 1) AS origin,
           string_split(unnest(string_split(entry, ':')[2:]), '-') AS bounds
    FROM entries WHERE regexp_full_match(entry, '[^:]+(:[0-9]+(-[0-9]+)?)+')
), executed AS (
    SELECT host, ts, origin, TRY_CAST(bounds[1] AS BIGINT) AS lo,
           TRY_CAST(bounds[-1] AS BIGINT) AS hi
    FROM spans QUALIFY bool_and(coalesce(lo <= hi, false)) OVER (PARTITION BY host, ts, entry)
), commits AS (
    SELECT DISTINCT origin, txn, ts AS committed_at FROM change_log WHERE op = 'commit'
)
