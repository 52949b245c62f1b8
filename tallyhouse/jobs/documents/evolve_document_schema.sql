WITH {{documents/cte_document_lines}}
SELECT file_id, line_no,
       if(received_at < TIMESTAMPTZ '2025-12-01 00:00:00+00', 1, 2) AS schema_version,
       if(json_type(content, '$.product_id') = 'VARCHAR', content ->> '$.product_id', NULL)
           AS product_id,
       if(json_type(content, '$.name') = 'VARCHAR', content ->> '$.name', NULL) AS name,
       if(schema_version = 2 AND json_type(content, '$.stock_count') IN ('BIGINT', 'UBIGINT'),
          TRY_CAST(content ->> '$.stock_count' AS BIGINT), NULL) AS stock_count
FROM document_lines WHERE content IS NOT NULL
