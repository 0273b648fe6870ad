-- uses: loan_months
SELECT month, state, count(*) AS n_loans, coalesce(sum(current_actual_upb), 0) AS upb,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM loan_months
GROUP BY month, state
