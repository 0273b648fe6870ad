-- uses: curate_performance
SELECT unnest([TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-01']) AS processing_date, *
FROM (
    SELECT file_name, count(*) AS n_rows, count(*) - count(reporting_year) AS n_null_month,
           sum(current_actual_upb) AS upb
    FROM curate_performance
    GROUP BY ALL
)
