SELECT landing_path, octet_length(file_bytes) AS n_bytes,
       count(DISTINCT entry_id) FILTER (load_state = 'started') AS n_attempts,
       count(DISTINCT entry_id) FILTER (load_state = 'failed') AS n_failures,
       last(load_state ORDER BY logged_at, entry_id) AS last_state,
       last(run_id ORDER BY logged_at, entry_id) AS last_run_id
FROM landed_files LEFT JOIN load_ledger USING (landing_path)
WHERE landing_path LIKE 'alder/raw/%.txt'
GROUP BY landing_path, file_bytes
HAVING count(*) FILTER (load_state = 'loaded') = 0
