-- uses: curated_feed_rows, load_configured_source, curate_performance
WITH sources AS (
    SELECT source_name, profile_id,
           CASE WHEN NOT json_valid(schema_doc) THEN 'bad_schema'
                WHEN json_type(schema_doc) <> 'OBJECT' THEN 'bad_schema'
                WHEN len(json_extract(schema_doc, '$.*.type')) < len(json_keys(schema_doc))
                    THEN 'bad_schema'
                WHEN (options_doc ->> 'file_format') NOT IN ('csv', 'parquet')
                    THEN 'unsupported_format'
                ELSE 'loaded' END AS status
    FROM source_profiles
    QUALIFY profile_id = min(profile_id) OVER (PARTITION BY source_name)
), stored AS (
    SELECT 'alder' AS source, reporting_year, COLUMNS('^is_') FROM curated_feed_rows
    UNION ALL SELECT 'birch', reporting_year, COLUMNS('^is_') FROM load_configured_source
    UNION ALL SELECT 'cedar', reporting_year, COLUMNS('^is_') FROM curate_performance
)
SELECT source_name, profile_id, status, count(source) AS n_rows,
       count(source) - count(reporting_year) AS n_null_month,
       count(*) FILTER (is_delinquent) AS n_delinquent, count(*) FILTER (is_prepaid) AS n_prepaid,
       count(*) FILTER (is_defaulted) AS n_defaulted
FROM sources LEFT JOIN stored ON source = source_name AND status = 'loaded'
GROUP BY ALL
