-- uses: loan_months
SELECT m.loan_sequence_number, m.month,
       arg_max(o.current_interest_rate, o.month) FILTER (o.month < m.month) AS rate_before,
       m.current_interest_rate AS rate_after,
       (count(*) FILTER (o.month > m.month))::INTEGER AS n_followed,
       min(o.month) FILTER (o.month > m.month AND o.state IN ('late3', 'repossessed', 'defaulted'))
           AS redefault_month
FROM loan_months AS m JOIN loan_months AS o ON o.loan = m.loan AND o.month_no <= m.month_no + 12
WHERE m.modification_flag = 'Y'
GROUP BY ALL
