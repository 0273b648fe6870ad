-- uses: traced_records
SELECT record_id, sent.ddlpi AS raw_value, ddlpi FROM traced_records
