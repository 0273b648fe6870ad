-- uses: traced_records
SELECT record_id, sent.monthly_reporting_period AS raw_value, reporting_month FROM traced_records
