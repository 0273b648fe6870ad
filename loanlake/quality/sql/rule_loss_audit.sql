-- uses: traced_records
WITH conversions AS (
    SELECT record_id, file_name,
           unnest(['monthly_reporting_period', 'defect_settlement_date',
                   'zero_balance_effective_date', 'ddlpi', 'net_sale_proceeds',
                   'current_loan_delinquency_status']) AS column_name,
           unnest([sent.monthly_reporting_period, sent.defect_settlement_date,
                   sent.zero_balance_effective_date, sent.ddlpi, sent.net_sale_proceeds,
                   sent.current_loan_delinquency_status]) AS raw_value,
           unnest([monthly_reporting_period IS NULL, defect_settlement_date IS NULL,
                   zero_balance_effective_date IS NULL, ddlpi IS NULL, net_sale_proceeds IS NULL,
                   delinquency_status IS NULL]) AS gives_null
    FROM traced_records
)
SELECT column_name, raw_value, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       min(record_id) AS first_record_id,
       (column_name, raw_value) IN (('net_sale_proceeds', 'U'), ('net_sale_proceeds', 'C'),
                                    ('current_loan_delinquency_status', 'RA')) AS is_known_code
FROM conversions
WHERE gives_null AND raw_value IS NOT NULL
GROUP BY column_name, raw_value
