-- uses: keyed_records
WITH ends AS (
    SELECT loan, month, first(r ORDER BY received_at, record_id) AS a,
           last(r ORDER BY received_at, record_id) AS z
    FROM (SELECT loan, month, received_at, record_id, is_delinquent,
                 coalesce(current_actual_upb, 0)::VARCHAR::DECIMAL(20, 2) AS upb
          FROM keyed_records) AS r
    GROUP BY loan, month
)
SELECT month, count(*) AS n_loans,
       count(*) FILTER (a.received_at >= month + INTERVAL 2 MONTH) AS n_late,
       count(*) FILTER (a.record_id <> z.record_id) AS n_restated,
       count(*) FILTER (a.is_delinquent) AS first_delinquent,
       count(*) FILTER (z.is_delinquent) AS last_delinquent,
       sum(a.upb)::DECIMAL(20, 2) AS first_upb, sum(z.upb)::DECIMAL(20, 2) AS last_upb,
       (last_upb - first_upb)::DECIMAL(20, 2) AS upb_change
FROM ends
GROUP BY month
