-- uses: feed_rows, quarterly_deliveries
SELECT * EXCLUDE (file_id, line_id) FROM quarterly_deliveries JOIN feed_rows USING (file_id)
