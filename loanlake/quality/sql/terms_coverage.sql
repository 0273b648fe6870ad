-- uses: scan_csv_inferred
WITH loans AS (
    SELECT DISTINCT file_name, loan_sequence_number FROM loan_performance
), versions AS (
    SELECT loan_sequence_number, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (terms_file_id) FROM scan_csv_inferred)
    GROUP BY loan_sequence_number
)
SELECT file_name, count(*) AS n_loans, count(*) FILTER (n_versions IS NULL) AS n_without_terms,
       count(*) FILTER (n_versions > 1) AS n_conflicting,
       count(n_versions) / count(*) AS covered_share
FROM loans FULL JOIN versions USING (loan_sequence_number)
WHERE loan_sequence_number IS NOT NULL
GROUP BY file_name
