-- uses: curated_feed_rows, ordered_deliveries
SELECT reporting_year, reporting_month, count(*) AS n_rows,
       count(*) FILTER (is_delinquent) AS n_delinquent, count(*) FILTER (is_prepaid) AS n_prepaid,
       count(*) FILTER (is_defaulted) AS n_defaulted
FROM curated_feed_rows JOIN ordered_deliveries USING (file_id)
WHERE is_last
GROUP BY ALL
