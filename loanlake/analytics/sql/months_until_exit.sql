-- uses: loan_months
SELECT * FROM loan_months AS m
WHERE NOT EXISTS (
    SELECT 1 FROM loan_months AS e
    WHERE e.loan = m.loan AND e.month < m.month AND e.zero_balance_code IS NOT NULL
)
