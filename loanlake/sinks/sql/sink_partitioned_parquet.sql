-- uses: curate_performance
SELECT reporting_year, reporting_month, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       sum(current_actual_upb) AS upb
FROM curate_performance
WHERE year(received_at) NOT BETWEEN 2005 AND 2014
GROUP BY ALL
