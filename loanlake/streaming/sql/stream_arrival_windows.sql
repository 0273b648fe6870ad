-- uses: curate_performance
SELECT time_bucket(INTERVAL 7 DAY, received_at, TIMESTAMP '1970-01-01') AS window_start, file_name,
       count(*) AS n_rows, count(*) - count(monthly_reporting_period) AS n_bad_month,
       count(*) FILTER (received_at >= monthly_reporting_period + INTERVAL 2 MONTH) AS n_late,
       min(monthly_reporting_period) AS oldest_month
FROM curate_performance
GROUP BY ALL
