-- One row per record and feed column, null values included.
SELECT record_id, file_name, column_name, raw_value, NULL::DOUBLE AS number
FROM (
    SELECT record_id, file_name, loan_sequence_number, monthly_reporting_period,
           current_loan_delinquency_status, defect_settlement_date, modification_flag,
           zero_balance_code, zero_balance_effective_date, ddlpi, net_sale_proceeds,
           step_modification_flag, deferred_payment_plan, delinquency_due_to_disaster,
           borrower_assistance_status_code
    FROM loan_performance
) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, file_name))))
UNION ALL
SELECT record_id, file_name, column_name, NULL, number
FROM (
    SELECT record_id, file_name, current_actual_upb, loan_age, remaining_months_to_legal_maturity,
           current_interest_rate, current_deferred_upb, mi_recoveries, non_mi_recoveries, expenses,
           legal_costs, maintenance_and_preservation_costs, taxes_and_insurance,
           miscellaneous_expenses, actual_loss_calculation, modification_cost, estimated_ltv,
           zero_balance_removal_upb, delinquent_accrued_interest, current_month_modification_cost,
           interest_bearing_upb
    FROM loan_performance
) UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (record_id, file_name))))
