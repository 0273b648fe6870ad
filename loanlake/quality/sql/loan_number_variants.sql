WITH numbers AS (
    SELECT loan_sequence_number, upper(trim(loan_sequence_number, ' ')) AS tidy_number,
           count(*) AS n_rows, min(record_id) AS first_record_id
    FROM loan_performance
    GROUP BY loan_sequence_number
)
SELECT variant.*, coalesce(tidy.n_rows, 0) AS tidy_rows
FROM numbers AS variant LEFT JOIN numbers AS tidy ON tidy.loan_sequence_number = variant.tidy_number
WHERE variant.loan_sequence_number <> variant.tidy_number
