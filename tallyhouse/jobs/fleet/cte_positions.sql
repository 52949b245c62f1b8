halves AS (
    SELECT DISTINCT host, ts, source_host,
           [regexp_extract(lsn, '^([0-9a-fA-F]{1,8})/([0-9a-fA-F]{1,8})$', ['high', 'low'])
            FOR lsn IN [written_lsn, flushed_lsn, replayed_lsn, checkpoint_lsn]] AS parsed
    FROM log_positions
), offsets AS (
    SELECT *, [try_cast('0x' || p.high AS UBIGINT)::HUGEINT * 4294967296
               + try_cast('0x' || p.low AS UBIGINT) FOR p IN parsed] AS bytes
    FROM halves
), positions AS (
    SELECT host, ts, source_host, bytes[1] AS written, bytes[2] AS flushed, bytes[3] AS replayed,
           bytes[4] AS checkpointed
    FROM offsets
)
