-- uses: curate_performance
-- The curated records that name a loan and a month, with short names for both.
SELECT *, loan_sequence_number AS loan, monthly_reporting_period AS month,
       reporting_year * 12 + reporting_month AS month_no
FROM curate_performance
WHERE loan_sequence_number IS NOT NULL AND monthly_reporting_period IS NOT NULL
