SELECT line_id, file_path, t[1] AS pool_number, t[2] AS loan_ref, t[3] AS as_of,
       TRY_CAST(t[4] AS DOUBLE) AS balance_cents,
       CASE WHEN regexp_full_match(t[5], '[+-]?\d+') THEN TRY_CAST(t[5] AS INTEGER) END AS rate_bp,
       CASE WHEN regexp_full_match(t[6], '[+-]?\d+') THEN TRY_CAST(t[6] AS INTEGER) END AS days_late,
       t[7] AS exit_reason, t[8] AS ltv, t[9] AS remark
FROM (
    SELECT line_id, file_path,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1)] AS t
    FROM pool_lines
    WHERE trim(line_text, ' ') <> ''
)
