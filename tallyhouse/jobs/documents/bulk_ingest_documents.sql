WITH {{documents/cte_writes}}
SELECT dataset, coalesce(given_id, file_id || ':' || line_no) AS doc_id, count(*) AS version,
       last(file_id ORDER BY received_at, file_id, line_no) AS file_id,
       last(content ORDER BY received_at, file_id, line_no) AS document
FROM writes GROUP BY 1, 2
