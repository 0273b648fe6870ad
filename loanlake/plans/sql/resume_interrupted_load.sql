-- uses: delivered_rows
SELECT dataset, monthly_reporting_period AS month, count(*) AS dataset_rows,
       count(*) AS table_rows, sum(current_actual_upb) AS upb
FROM delivered_rows
WHERE is_last
GROUP BY ALL
