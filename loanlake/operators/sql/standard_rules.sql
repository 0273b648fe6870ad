-- The twelve loan rules, applied to whichever statement is given the name raw.
SELECT * EXCLUDE (status_text),
       CASE WHEN regexp_full_match(status_text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN TRY_CAST(trunc(TRY_CAST(status_text AS DOUBLE)) AS INTEGER) END AS delinquency_status,
       delinquency_status > 0 AS is_delinquent,
       zero_balance_code = '01' AS is_prepaid,
       zero_balance_code IN ('02', '03', '09') AS is_defaulted,
       TIMESTAMP '2025-01-01' AS processing_date,
       year(monthly_reporting_period)::INTEGER AS reporting_year,
       month(monthly_reporting_period)::INTEGER AS reporting_month
FROM (
    SELECT * REPLACE (
        try_strptime(regexp_extract(monthly_reporting_period, '^\d{6}$'), '%Y%m')::DATE
            AS monthly_reporting_period,
        try_strptime(regexp_extract(defect_settlement_date, '^\d{6}$'), '%Y%m')::DATE
            AS defect_settlement_date,
        try_strptime(regexp_extract(zero_balance_effective_date, '^\d{6}$'), '%Y%m')::DATE
            AS zero_balance_effective_date,
        try_strptime(regexp_extract(ddlpi, '^\d{6}$'), '%Y%m')::DATE AS ddlpi,
        TRY_CAST(regexp_extract(net_sale_proceeds, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
                 AS DOUBLE) AS net_sale_proceeds
    ), current_loan_delinquency_status AS status_text
    FROM raw
)
