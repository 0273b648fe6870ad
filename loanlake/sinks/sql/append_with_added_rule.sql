-- uses: curate_performance
SELECT reporting_year,
       CASE WHEN year(received_at) >= 2015 THEN delinquency_status >= 3 END AS is_serious,
       count(*) AS n_rows, count(*) FILTER (is_delinquent) AS n_delinquent
FROM curate_performance
GROUP BY ALL
