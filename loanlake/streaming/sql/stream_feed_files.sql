-- uses: curated_feed_rows
SELECT * EXCLUDE (line_id) FROM curated_feed_rows SEMI JOIN feed_files USING (file_id)
