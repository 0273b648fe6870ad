-- uses: loan_months
SELECT loan_sequence_number, record_id, month, min(month) OVER (PARTITION BY loan) AS first_month,
       current_actual_upb, current_interest_rate, delinquency_status, zero_balance_code
FROM loan_months
QUALIFY month = max(month) OVER (PARTITION BY loan)
