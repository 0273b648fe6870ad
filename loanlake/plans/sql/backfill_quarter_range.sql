-- uses: curated_feed_rows, quarterly_deliveries
SELECT * EXCLUDE (file_id, line_id) FROM quarterly_deliveries JOIN curated_feed_rows USING (file_id)
