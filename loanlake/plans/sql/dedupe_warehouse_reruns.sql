-- uses: curated_feed_rows
SELECT r.* EXCLUDE (line_id, file_id) REPLACE (min(delivered_at) AS processing_date),
       count(*) AS n_copies
FROM curated_feed_rows AS r JOIN feed_files USING (file_id)
GROUP BY ALL
