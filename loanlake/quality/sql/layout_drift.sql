-- uses: feed_fields
WITH shapes AS (
    SELECT file_id, len(t)::INTEGER AS n_fields,
           count(*) OVER (PARTITION BY file_id, len(t)) AS n_alike
    FROM feed_fields
)
SELECT file_id, file_path, count(n_fields) AS n_lines,
       count(*) FILTER (n_fields < 32) AS n_short, count(*) FILTER (n_fields > 32) AS n_long,
       first(n_fields ORDER BY n_alike DESC, n_fields DESC) AS usual_fields,
       coalesce(usual_fields <> 32, false) AS has_drifted
FROM feed_files FULL JOIN shapes USING (file_id)
GROUP BY file_id, file_path
