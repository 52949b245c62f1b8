SELECT DISTINCT log_id, user_id, activity_type, ts,
       if(json_type(content, '$.ip') = 'VARCHAR', content ->> '$.ip', NULL) AS ip,
       if(json_type(content, '$.device') = 'VARCHAR', content ->> '$.device', NULL) AS device,
       if(json_type(content, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          TRY_CAST(content ->> '$.amount' AS DECIMAL(12, 2)), NULL) AS amount
FROM (SELECT *, if(json_valid(details), details, NULL) AS content FROM activity_log)
