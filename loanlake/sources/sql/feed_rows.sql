-- uses: feed_fields
-- Each feed line in the 32 typed columns.
SELECT line_id, file_id,
       t[1] AS loan_sequence_number, t[2] AS monthly_reporting_period, d[3] AS current_actual_upb,
       t[4] AS current_loan_delinquency_status, i[5] AS loan_age,
       i[6] AS remaining_months_to_legal_maturity, t[7] AS defect_settlement_date,
       t[8] AS modification_flag, t[9] AS zero_balance_code, t[10] AS zero_balance_effective_date,
       d[11] AS current_interest_rate, d[12] AS current_deferred_upb, t[13] AS ddlpi,
       d[14] AS mi_recoveries, t[15] AS net_sale_proceeds, d[16] AS non_mi_recoveries,
       d[17] AS expenses, d[18] AS legal_costs, d[19] AS maintenance_and_preservation_costs,
       d[20] AS taxes_and_insurance, d[21] AS miscellaneous_expenses,
       d[22] AS actual_loss_calculation, d[23] AS modification_cost,
       t[24] AS step_modification_flag, t[25] AS deferred_payment_plan, d[26] AS estimated_ltv,
       d[27] AS zero_balance_removal_upb, d[28] AS delinquent_accrued_interest,
       t[29] AS delinquency_due_to_disaster, t[30] AS borrower_assistance_status_code,
       d[31] AS current_month_modification_cost, d[32] AS interest_bearing_upb
FROM feed_fields
