-- uses: traced_records
SELECT record_id, sent.current_loan_delinquency_status AS raw_value, delinquency_status
FROM traced_records
