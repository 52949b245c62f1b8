{{documents/cte_document_lines}}, requests AS (
    SELECT file_id, received_at, line_no, content,
           if(json_type(action, '$.index._index') = 'VARCHAR', action ->> '$.index._index', dataset)
               AS dataset,
           if(json_type(action, '$.index._id') = 'VARCHAR', action ->> '$.index._id', NULL)
               AS given_id
    FROM document_lines
    WHERE content IS NOT NULL AND json_type(action, '$.index') = 'OBJECT'
), writes AS (
    SELECT *, given_id IS NULL OR 1 = row_number() OVER (
                  PARTITION BY dataset, given_id
                  ORDER BY received_at DESC, file_id DESC, line_no DESC) AS is_live
    FROM requests
)
