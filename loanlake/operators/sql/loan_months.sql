-- uses: keyed_records
SELECT *,
       CASE WHEN is_prepaid THEN 'prepaid'
            WHEN is_defaulted THEN 'defaulted'
            WHEN zero_balance_code IS NOT NULL THEN 'removed'
            WHEN current_loan_delinquency_status = 'RA' THEN 'repossessed'
            WHEN delinquency_status IS NULL THEN 'unknown'
            WHEN delinquency_status <= 0 THEN 'current'
            ELSE 'late' || least(delinquency_status, 3) END AS state
FROM keyed_records
QUALIFY row_number() OVER (PARTITION BY loan, month ORDER BY received_at DESC, record_id DESC) = 1
