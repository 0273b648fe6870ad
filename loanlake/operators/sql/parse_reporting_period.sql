-- uses: traced_records
SELECT record_id, sent.monthly_reporting_period AS raw_value, monthly_reporting_period
FROM traced_records
