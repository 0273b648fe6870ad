-- uses: loan_months
SELECT m.loan_sequence_number, m.month, m.loan[-1] IN ('0', '1', '2') AS is_test,
       n.state = 'prepaid' AS label
FROM loan_months AS m LEFT JOIN loan_months AS n ON n.loan = m.loan AND n.month_no = m.month_no + 1
WHERE m.zero_balance_code IS NULL
