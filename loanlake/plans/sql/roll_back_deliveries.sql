-- uses: curated_feed_rows, ordered_deliveries
SELECT sink, dataset, file_id, monthly_reporting_period AS month, count(*) AS n_rows,
       sum(current_actual_upb) AS upb
FROM curated_feed_rows JOIN (
    SELECT file_id, dataset, unnest(if(is_current, ['table', 'dataset'], ['table'])) AS sink
    FROM (
        SELECT file_id, dataset, lead(file_id) OVER path IS NULL AS is_current
        FROM ordered_deliveries
        WHERE NOT collides AND delivered_at < TIMESTAMP '2024-09-01'
        WINDOW path AS (PARTITION BY file_path ORDER BY delivered_at, file_id)
    )
) USING (file_id)
GROUP BY ALL
