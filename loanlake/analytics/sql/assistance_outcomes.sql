-- uses: loan_months
WITH starts AS (
    SELECT loan, month_no, borrower_assistance_status_code AS plan_code,
           delinquency_due_to_disaster IS NOT DISTINCT FROM 'Y' AS in_disaster
    FROM loan_months
    QUALIFY plan_code IN ('F', 'R', 'T')
        AND plan_code IS DISTINCT FROM lag(plan_code) OVER (PARTITION BY loan ORDER BY month)
), followed AS (
    SELECT plan_code, in_disaster,
           coalesce(arg_min(state, o.month) FILTER (zero_balance_code IS NOT NULL),
                    min(state) FILTER (o.month_no = s.month_no + 12), 'no_row') AS outcome
    FROM starts AS s
    JOIN loan_months AS o ON o.loan = s.loan AND o.month_no - s.month_no BETWEEN 0 AND 12
    GROUP BY s.loan, s.month_no, plan_code, in_disaster
)
SELECT plan_code, in_disaster, outcome, count(*) AS n_starts,
       count(*) / sum(count(*)) OVER (PARTITION BY plan_code, in_disaster) AS share
FROM followed
GROUP BY plan_code, in_disaster, outcome
