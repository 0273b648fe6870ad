-- uses: traced_records
SELECT record_id, sent.monthly_reporting_period AS raw_value, reporting_year FROM traced_records
