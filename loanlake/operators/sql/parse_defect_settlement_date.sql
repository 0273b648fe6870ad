-- uses: traced_records
SELECT record_id, sent.defect_settlement_date AS raw_value, defect_settlement_date
FROM traced_records
