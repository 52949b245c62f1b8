lock_pairs AS (
    SELECT DISTINCT host, ts, locktype, w.pid AS blocked_pid, w.db_user AS blocked_user,
           w.sql_text AS blocked_query, o.pid AS blocking_pid, o.db_user AS blocking_user,
           o.sql_text AS blocking_query, o.is_granted AS blocking_granted
    FROM lock_samples w JOIN lock_samples o USING (host, ts, locktype)
    WHERE NOT w.is_granted AND w.pid <> o.pid
      AND (w.relation_id, w.page_no, w.tuple_no, w.transaction_id)
          IS NOT DISTINCT FROM (o.relation_id, o.page_no, o.tuple_no, o.transaction_id)
)
