-- uses: delivered_rows
WITH in_table AS (
    SELECT * EXCLUDE (is_last, is_redelivery) FROM delivered_rows
), in_datasets AS (
    SELECT * EXCLUDE (is_last, is_redelivery) FROM delivered_rows WHERE is_last
), kinds AS (
    SELECT dataset, monthly_reporting_period AS month, 'dataset' AS kind FROM in_datasets
    UNION ALL
    SELECT dataset, monthly_reporting_period,
           if(to_json(in_table) IN (SELECT to_json(in_datasets) FROM in_datasets), 'fresh', 'stale')
    FROM in_table
)
SELECT dataset, month, count(*) FILTER (kind = 'dataset') AS dataset_rows,
       count(*) FILTER (kind <> 'dataset') AS table_rows,
       count(*) FILTER (kind = 'stale') AS stale_rows,
       CASE WHEN stale_rows > 0 THEN 'stale' WHEN dataset_rows = table_rows THEN 'match'
            ELSE 'repeated' END AS status
FROM kinds
GROUP BY dataset, month
