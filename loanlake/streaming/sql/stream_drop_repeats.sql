-- uses: curate_performance
SELECT DISTINCT record_id, received_at, loan_sequence_number, monthly_reporting_period AS month,
       current_actual_upb, delinquency_status
FROM curate_performance
