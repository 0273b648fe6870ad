-- uses: ordered_deliveries
SELECT file_id, file_path, dataset, count(line_id) AS n_lines
FROM ordered_deliveries LEFT JOIN feed_lines USING (file_id)
GROUP BY ALL
