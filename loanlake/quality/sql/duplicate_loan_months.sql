-- uses: traced_records
SELECT loan_sequence_number, monthly_reporting_period AS month, count(*) AS n_rows,
       count(DISTINCT record_id) AS n_records,
       count(DISTINCT struct_update(sent, record_id := 0, file_name := 0, received_at := 0))
           AS n_versions,
       last(record_id ORDER BY received_at, record_id) AS latest_record_id
FROM traced_records
WHERE loan_sequence_number IS NOT NULL AND monthly_reporting_period IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
