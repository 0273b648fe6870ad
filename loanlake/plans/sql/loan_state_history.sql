-- uses: loan_months
WITH marked AS (
    SELECT *, (delinquency_status, current_interest_rate, zero_balance_code) AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY loan ORDER BY month) AS starts
    FROM loan_months
), versions AS (
    SELECT *, max(month) FILTER (starts) OVER (PARTITION BY loan ORDER BY month) AS valid_from
    FROM marked
)
SELECT loan AS loan_sequence_number, valid_from,
       lead(valid_from) OVER (PARTITION BY loan ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS n_months,
       delinquency_status, current_interest_rate, zero_balance_code
FROM versions
GROUP BY loan, valid_from, delinquency_status, current_interest_rate, zero_balance_code
