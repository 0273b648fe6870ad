-- uses: loan_months
SELECT b.month, count(*) AS n_exposed, sum(a.current_actual_upb) AS start_upb,
       sum(if(b.is_prepaid, a.current_actual_upb, 0)) / start_upb AS prepay_rate,
       sum(if(b.is_defaulted, a.current_actual_upb, 0)) / start_upb AS default_rate,
       1 - pow(1 - prepay_rate, 12) AS annual_prepay_rate,
       1 - pow(1 - default_rate, 12) AS annual_default_rate
FROM loan_months AS a JOIN loan_months AS b ON a.loan = b.loan AND b.month_no = a.month_no + 1
WHERE a.zero_balance_code IS NULL AND a.current_actual_upb > 0
GROUP BY b.month
