-- uses: loan_months
WITH market AS (
    SELECT reporting_year, quantile_disc(current_interest_rate, 0.5) AS rate
    FROM loan_months
    WHERE loan_age BETWEEN 0 AND 3 AND current_interest_rate IS NOT NULL
    GROUP BY ALL
)
SELECT (floor((a.current_interest_rate::DECIMAL(18, 3) - rate::DECIMAL(18, 3)) * 2) * 50)::BIGINT
           AS gap_bp,
       count(*) AS n_observed, count(*) FILTER (b.is_prepaid) AS n_prepaid,
       n_prepaid / n_observed AS prepay_rate
FROM loan_months AS a
JOIN market USING (reporting_year)
JOIN loan_months AS b ON a.loan = b.loan AND b.month_no = a.month_no + 1
WHERE a.zero_balance_code IS NULL AND a.current_interest_rate IS NOT NULL
GROUP BY gap_bp
