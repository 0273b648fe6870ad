-- uses: loan_months
SELECT month, count(*) AS n_active, sum(current_actual_upb) AS upb,
       count(*) FILTER (is_delinquent) / count(*) AS delinquent_share,
       weighted_avg(current_interest_rate, current_actual_upb) AS avg_rate,
       weighted_avg(loan_age, current_actual_upb) AS avg_age,
       weighted_avg(remaining_months_to_legal_maturity, current_actual_upb) AS avg_remaining
FROM loan_months
WHERE zero_balance_code IS NULL AND current_actual_upb > 0
GROUP BY month
