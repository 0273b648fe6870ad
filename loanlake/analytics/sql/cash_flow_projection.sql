-- uses: loan_months
WITH RECURSIVE steps AS (
    SELECT file_name, 1 AS step, current_actual_upb AS b, current_interest_rate / 1200 AS r,
           remaining_months_to_legal_maturity AS n
    FROM (SELECT * FROM loan_months QUALIFY month = max(month) OVER (PARTITION BY loan))
    WHERE zero_balance_code IS NULL AND b > 0 AND r > 0 AND n BETWEEN 1 AND 600
    UNION ALL
    SELECT file_name, step + 1, (b - b * r / (pow(1 + r, n) - 1)) * 0.99, r, n - 1
    FROM steps
    WHERE n > 1
)
SELECT file_name, step, count(*) AS n_loans, sum(b * r) AS interest, sum(due) AS scheduled,
       sum((b - due) * 0.01) AS prepaid, sum((b - due) * 0.99) AS closing
FROM (SELECT *, if(n = 1, b, b * r / (pow(1 + r, n) - 1)) AS due FROM steps)
GROUP BY file_name, step
