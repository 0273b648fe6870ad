-- uses: pool_rows
SELECT *, balance_cents / 100 AS balance, floor(days_late / 30)::INTEGER AS months_late,
       months_late >= 1 AS is_delinquent, exit_reason = 'payoff' AS is_prepaid,
       exit_reason IN ('foreclosure', 'short sale') AS is_defaulted,
       year(as_of)::INTEGER AS reporting_year, month(as_of)::INTEGER AS reporting_month
FROM (
    SELECT * REPLACE (
        upper(trim(loan_ref, ' ')) AS loan_ref,
        try_strptime(regexp_extract(as_of, '^\d\d/\d{4}$'), '%m/%Y')::DATE AS as_of,
        lower(trim(exit_reason, ' ')) AS exit_reason
    )
    FROM pool_rows
)
