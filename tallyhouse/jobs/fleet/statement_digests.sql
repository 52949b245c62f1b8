WITH shapes AS (
    SELECT elapsed_us, regexp_replace(sql_text, '''([^'']|'''')*''', '?', 'g') AS no_strings,
           regexp_replace(no_strings, '\b[0-9]+(\.[0-9]+)?', '?', 'g') AS no_numbers,
           regexp_replace(no_numbers, '[[:space:]]+', ' ', 'g') AS spaced,
           lower(trim(regexp_replace(spaced, '\?( *, *\?)+', '?', 'g'), ' ')) AS digest
    FROM statement_log WHERE sql_text IS NOT NULL AND elapsed_us IS NOT NULL
)
SELECT digest, row_number() OVER (ORDER BY sum(elapsed_us) DESC, digest)::INT AS rank,
       count(*) AS exec_count, round(sum(elapsed_us)::BIGINT * 0.001, 2)::DECIMAL(24, 2) AS total_ms,
       round((sum(elapsed_us) // count(*))::BIGINT * 0.001, 2)::DECIMAL(24, 2) AS avg_ms,
       round(max(elapsed_us) * 0.001, 2)::DECIMAL(24, 2) AS max_ms
FROM shapes GROUP BY digest QUALIFY rank <= 10
