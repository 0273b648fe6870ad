-- uses: feed_rows
SELECT * EXCLUDE (line_id) FROM feed_rows
