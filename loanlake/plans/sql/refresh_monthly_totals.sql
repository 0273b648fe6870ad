-- uses: loan_months
SELECT month, count(*) AS n_loans, count(*) FILTER (is_delinquent) AS n_delinquent,
       coalesce(sum(current_actual_upb::VARCHAR::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS upb,
       month IN (SELECT month FROM keyed_records WHERE year(received_at) >= 2021) AS refreshed
FROM loan_months
GROUP BY month
