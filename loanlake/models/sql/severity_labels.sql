-- uses: first_defaults
SELECT loan_sequence_number, month, loan[-1] IN ('0', '1', '2') AS is_test,
       -actual_loss_calculation / zero_balance_removal_upb AS label
FROM first_defaults
WHERE zero_balance_removal_upb > 0
