-- uses: curate_performance
SELECT (1999 + n // 4)::INTEGER AS year, (1 + n % 4)::INTEGER AS quarter, count(record_id) AS n_rows,
       count(DISTINCT loan_sequence_number) AS n_loans,
       min(monthly_reporting_period) AS first_month, max(monthly_reporting_period) AS last_month,
       coalesce(date_diff('month', first_month, last_month) + 1
                - count(DISTINCT monthly_reporting_period), 0)::INTEGER AS n_missing_months
FROM range(100) AS quarters(n)
LEFT JOIN curate_performance ON file_name = format('loans_{}Q{}.parquet', 1999 + n // 4, 1 + n % 4)
GROUP BY n
