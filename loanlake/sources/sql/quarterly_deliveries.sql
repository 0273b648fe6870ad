-- uses: ordered_deliveries
SELECT file_id,
       TRY_CAST(regexp_extract(file_path, '(?:^|/)perf_data_time_(\d{4})Q[1-4]\.txt$', 1)
                AS INTEGER) AS year,
       TRY_CAST(file_path[-5] AS INTEGER) AS quarter
FROM ordered_deliveries
WHERE is_last AND year BETWEEN 1999 AND 2023
