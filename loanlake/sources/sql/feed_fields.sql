-- The fields of each feed line that is not blank, unquoted, with null for an empty one.
SELECT line_id, file_id, line_text,
       [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(line_text || '|', '("[^"]*"|[^|]*)\|', 1)] AS t,
       [CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN TRY_CAST(field AS DOUBLE) END FOR field IN t] AS d,
       [CASE WHEN regexp_full_match(field, '[+-]?\d+')
             THEN TRY_CAST(field AS INTEGER) END FOR field IN t] AS i
FROM feed_lines
WHERE trim(line_text, ' ') <> ''
