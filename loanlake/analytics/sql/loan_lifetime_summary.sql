-- uses: months_until_exit
SELECT loan_sequence_number, first(file_name ORDER BY month) AS file_name,
       min(month) AS first_month, max(month) AS last_month,
       max(month_no) - min(month_no) AS duration, count(*) AS n_months,
       first(current_actual_upb ORDER BY month) AS first_upb,
       coalesce(min(state) FILTER (zero_balance_code IS NOT NULL), 'active') AS outcome,
       count(*) FILTER (is_delinquent) AS n_delinquent, max(delinquency_status) AS worst_status,
       min(month) FILTER (delinquency_status >= 3) AS first_serious_month,
       count(*) FILTER (modification_flag IN ('Y', 'P')) > 0 AS ever_modified
FROM months_until_exit
GROUP BY loan_sequence_number
