-- uses: traced_records
SELECT record_id, sent.current_loan_delinquency_status AS raw_value, is_delinquent
FROM traced_records
