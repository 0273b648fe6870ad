-- uses: loan_lifetime_summary
WITH ages AS (
    SELECT file_name, unnest(generate_series(0, max(duration)))::INTEGER AS age
    FROM loan_lifetime_summary
    GROUP BY file_name
)
SELECT file_name, age, count(*) AS n_loans,
       count(*) FILTER (outcome = 'prepaid' AND duration <= age) AS n_prepaid,
       count(*) FILTER (outcome = 'defaulted' AND duration <= age) AS n_defaulted,
       n_prepaid / n_loans AS prepaid_share, n_defaulted / n_loans AS defaulted_share
FROM ages JOIN loan_lifetime_summary USING (file_name)
GROUP BY file_name, age
