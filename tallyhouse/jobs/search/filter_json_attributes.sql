WITH parsed AS (
    SELECT product_id, product_name, if(json_valid(attributes), attributes, NULL) AS content
    FROM products
), typed AS (
    SELECT *, content ->> '$.warranty_months' AS months,
           CASE json_type(content, '$.warranty_months')
               WHEN 'VARCHAR' THEN regexp_full_match(months, '[0-9]+')
               ELSE TRY_CAST(months AS DOUBLE) % 1 = 0 END AS is_whole,
           CASE json_type(content, '$.features')
               WHEN 'OBJECT' THEN list_contains(json_keys(content, '$.features'), 'foldable')
               WHEN 'ARRAY' THEN list_contains(content ->> '$.features[*]', 'foldable')
               ELSE (content ->> '$.features') = 'foldable' END AS is_foldable
    FROM parsed
)
SELECT product_id, product_name, TRY_CAST(months AS INT) AS warranty_months,
       CASE WHEN (content -> '$.wireless')::VARCHAR IN ('true', '"yes"') THEN true
            WHEN (content -> '$.wireless')::VARCHAR IN ('false', '"no"') THEN false END AS wireless,
       if(json_type(content, '$.specs.color') = 'VARCHAR', content ->> '$.specs.color', NULL)
           AS color
FROM typed WHERE is_foldable AND is_whole AND warranty_months > 12
