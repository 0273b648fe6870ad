-- uses: curated_feed_rows, ordered_deliveries
-- The curated lines of the deliveries whose dataset name is theirs alone.
SELECT dataset, is_last, previous_id IS NOT NULL AS is_redelivery, r.* EXCLUDE (line_id, file_id)
FROM curated_feed_rows AS r JOIN ordered_deliveries USING (file_id)
WHERE NOT collides
