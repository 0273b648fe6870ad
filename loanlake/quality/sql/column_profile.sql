-- uses: feed_cells
SELECT file_name, column_name, count(*) AS n_rows,
       count(*) - count(raw_value) - count(number) AS n_null,
       count(DISTINCT raw_value) + count(DISTINCT number) AS n_distinct,
       min(number) AS min_number, max(number) AS max_number,
       max(length(raw_value))::INTEGER AS max_length
FROM feed_cells
GROUP BY ALL
