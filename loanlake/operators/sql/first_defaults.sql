-- uses: loan_months
SELECT * FROM loan_months WHERE is_defaulted QUALIFY month = min(month) OVER (PARTITION BY loan)
