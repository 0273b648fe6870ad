-- uses: curate_performance
SELECT file_name, count(*) AS n_rows, count(*) FILTER (is_delinquent) AS n_delinquent,
       count(*) FILTER (is_prepaid) AS n_prepaid, count(*) FILTER (is_defaulted) AS n_defaulted,
       sum(current_actual_upb) AS upb
FROM curate_performance
GROUP BY ALL
