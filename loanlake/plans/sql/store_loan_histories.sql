-- uses: loan_months
SELECT loan_sequence_number, month, record_id, file_name, state, current_actual_upb FROM loan_months
