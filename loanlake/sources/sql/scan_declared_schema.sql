-- uses: pool_rows
SELECT * EXCLUDE (line_id, file_path) FROM pool_rows
