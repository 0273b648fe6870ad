-- uses: curated_pool_rows
SELECT * EXCLUDE (line_id, file_path) FROM curated_pool_rows
