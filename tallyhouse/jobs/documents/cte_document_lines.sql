file_lines AS (
    SELECT file_id, received_at, dataset, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, string_split(regexp_replace(body, '\n$', ''), chr(10)) AS lines
          FROM raw_files WHERE kind = 'bulk')
), parsed_lines AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS content
    FROM file_lines
), document_lines AS (
    SELECT *, lag(content) OVER (PARTITION BY file_id ORDER BY line_no) AS action
    FROM parsed_lines QUALIFY line_no % 2 = 0
)
