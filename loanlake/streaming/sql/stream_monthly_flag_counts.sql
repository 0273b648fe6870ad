-- uses: loan_months
SELECT month, count(*) AS n_loans, count(*) FILTER (is_delinquent) AS n_delinquent,
       count(*) FILTER (is_prepaid) AS n_prepaid, count(*) FILTER (is_defaulted) AS n_defaulted
FROM loan_months
GROUP BY month
