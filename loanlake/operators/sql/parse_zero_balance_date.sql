-- uses: traced_records
SELECT record_id, sent.zero_balance_effective_date AS raw_value, zero_balance_effective_date
FROM traced_records
