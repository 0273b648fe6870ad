WITH lines AS (
    SELECT terms_file_id, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line
    FROM terms_files
), fields AS (
    SELECT terms_file_id,
           [nullif(replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"'), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS t
    FROM lines
    WHERE trim(line, ' ') <> ''
)
SELECT terms_file_id, t[1] AS loan_sequence_number, t[2]::DATE AS first_payment_date,
       t[3]::INTEGER AS credit_score, t[4]::INTEGER AS original_upb, t[5]::DOUBLE AS original_rate,
       t[6]::INTEGER AS original_term, t[7]::BOOLEAN AS first_time_buyer, t[8] AS area_code,
       t[9] AS servicer_name
FROM fields
