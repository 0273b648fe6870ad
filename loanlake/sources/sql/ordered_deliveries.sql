-- Each delivery with its dataset and its place among the deliveries of its path.
SELECT *,
       replace(string_split(file_path, '/')[-1], '.txt', '') AS dataset,
       count(DISTINCT file_path) OVER (PARTITION BY dataset) > 1 AS collides,
       lag(file_id) OVER path AS previous_id,
       lead(file_id) OVER path IS NULL AS is_last
FROM feed_files
WINDOW path AS (PARTITION BY file_path ORDER BY delivered_at, file_id)
