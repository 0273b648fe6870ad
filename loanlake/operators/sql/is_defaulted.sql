-- uses: traced_records
SELECT record_id, sent.zero_balance_code AS raw_value, is_defaulted FROM traced_records
