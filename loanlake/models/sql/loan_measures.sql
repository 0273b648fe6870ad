-- uses: loan_lifetime_summary
SELECT loan_sequence_number, ln(first_upb) AS log_upb, duration,
       n_delinquent / n_months AS delinquent_share,
       least(greatest(coalesce(worst_status, 0), 0), 12) AS worst
FROM loan_lifetime_summary
WHERE first_upb > 0
