-- uses: loan_months
SELECT * EXCLUDE (loan, month, month_no, state) FROM loan_months
