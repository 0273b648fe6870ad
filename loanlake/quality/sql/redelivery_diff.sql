-- uses: feed_rows, ordered_deliveries
WITH keyed AS (
    SELECT file_id, loan_sequence_number, monthly_reporting_period, to_json(feed_rows) AS fields
    FROM feed_rows
    WHERE loan_sequence_number IS NOT NULL AND monthly_reporting_period IS NOT NULL
    QUALIFY line_id = max(line_id)
        OVER (PARTITION BY file_id, loan_sequence_number, monthly_reporting_period)
), older AS (
    SELECT d.file_id, loan_sequence_number, monthly_reporting_period, fields AS old_fields
    FROM ordered_deliveries AS d JOIN keyed ON keyed.file_id = d.previous_id
), compared AS (
    SELECT file_id, loan_sequence_number, monthly_reporting_period, file_path,
           CASE WHEN old_fields IS NULL THEN 'added' WHEN fields IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           CASE WHEN change <> 'changed' THEN []
                ELSE [name FOR name IN json_keys(fields)[3:]
                      IF (fields ->> name) IS DISTINCT FROM (old_fields ->> name)]
                END AS changed_columns
    FROM keyed
    FULL JOIN older USING (file_id, loan_sequence_number, monthly_reporting_period)
    JOIN ordered_deliveries USING (file_id)
    WHERE previous_id IS NOT NULL
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
