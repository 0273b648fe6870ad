-- uses: curated_feed_rows, ordered_deliveries
SELECT dataset, file_id, loan_sequence_number, monthly_reporting_period, current_actual_upb,
       count(*) OVER (PARTITION BY file_id) AS file_rows,
       min(monthly_reporting_period) OVER loan AS first_month,
       rank() OVER (loan ORDER BY monthly_reporting_period NULLS LAST) AS month_rank
FROM curated_feed_rows JOIN ordered_deliveries USING (file_id)
WHERE NOT collides
WINDOW loan AS (PARTITION BY file_id, loan_sequence_number)
