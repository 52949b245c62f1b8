WITH {{fleet/cte_positions}}, grown AS (
    SELECT *, written - lag(written) OVER w AS growth,
           (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS seconds
    FROM positions WHERE written IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY ts)
)
SELECT host, ts, (written - checkpointed)::DECIMAL(20, 0) AS checkpoint_age_bytes,
       (written - flushed)::DECIMAL(20, 0) AS unflushed_bytes,
       written - checkpointed > 1073741824 AS over_limit,
       if(growth >= 0, growth, NULL)::DECIMAL(20, 0) AS generated_bytes,
       if(growth >= 0, growth::DOUBLE / seconds, NULL) AS bytes_per_second
FROM grown
