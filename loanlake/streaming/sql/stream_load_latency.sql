SELECT f.landing_path, landed_at, min(logged_at) AS loaded_at,
       date_diff('microsecond', landed_at, loaded_at) // 1000000 AS wait_seconds,
       loaded_at IS NULL AS overdue
FROM landed_files AS f
LEFT JOIN load_ledger AS l
  ON l.landing_path = f.landing_path AND load_state = 'loaded'
 AND logged_at BETWEEN landed_at AND landed_at + INTERVAL 24 HOUR
WHERE f.landing_path LIKE 'alder/raw/%.txt'
GROUP BY f.landing_path, landed_at
