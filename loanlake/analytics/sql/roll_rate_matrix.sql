-- uses: loan_months
SELECT b.reporting_year AS year, a.state AS from_state, b.state AS to_state, count(*) AS n_moves,
       coalesce(sum(a.current_actual_upb), 0) AS from_upb,
       count(*) / sum(count(*)) OVER (PARTITION BY b.reporting_year, a.state) AS probability
FROM loan_months AS a JOIN loan_months AS b ON a.loan = b.loan AND b.month_no = a.month_no + 1
WHERE a.zero_balance_code IS NULL
GROUP BY b.reporting_year, a.state, b.state
