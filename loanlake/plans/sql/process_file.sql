-- uses: curated_feed_rows, ordered_deliveries
SELECT unnest(['dataset', 'table']) AS sink, dataset, r.* EXCLUDE (line_id, file_id)
FROM curated_feed_rows AS r JOIN ordered_deliveries USING (file_id)
WHERE is_last AND file_path = 'alder/raw/perf_data_time_2020Q4.txt'
