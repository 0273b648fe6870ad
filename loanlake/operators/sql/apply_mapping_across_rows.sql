WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS file_rows,
           rank() OVER (PARTITION BY file_name ORDER BY current_actual_upb DESC NULLS LAST)
               AS balance_rank
    FROM loan_performance
)
SELECT record_id, file_name, current_actual_upb, file_rows, balance_rank,
       unnest(['deferred', 'interest_bearing']) AS amount_kind,
       unnest([current_deferred_upb, interest_bearing_upb]) AS amount
FROM ranked
