-- uses: loan_months
WITH exact AS (
    SELECT loan, month, month_no, record_id, zero_balance_code, loan_age::BIGINT AS age,
           COLUMNS('_upb$|expenses$|_costs$|^taxes')::VARCHAR::DECIMAL(20, 2)
    FROM loan_months
), checked AS (
    SELECT loan, month, record_id,
           month > min(month) FILTER (zero_balance_code IS NOT NULL) OVER history AS after_exit,
           zero_balance_code IS NOT NULL AND current_actual_upb <> 0 AS exit_with_balance,
           current_actual_upb < 0 AS negative_balance,
           current_actual_upb <> current_deferred_upb + interest_bearing_upb AS balance_split,
           expenses <> legal_costs + maintenance_and_preservation_costs + taxes_and_insurance
                       + miscellaneous_expenses AS expense_sum,
           age - lag(age) OVER history <> month_no - lag(month_no) OVER history AS age_step
    FROM exact
    WINDOW history AS (PARTITION BY loan ORDER BY month)
)
SELECT loan AS loan_sequence_number, month, check_name, record_id
FROM checked UNPIVOT (fails FOR check_name IN (COLUMNS(* EXCLUDE (loan, month, record_id))))
WHERE fails
