-- uses: traced_records
SELECT record_id, sent.zero_balance_code AS raw_value, is_prepaid FROM traced_records
