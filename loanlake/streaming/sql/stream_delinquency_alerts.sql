-- uses: keyed_records
WITH reports AS (
    SELECT DISTINCT loan_sequence_number, month, record_id, received_at, delinquency_status
    FROM keyed_records
    WHERE delinquency_status IS NOT NULL
), accepted AS (
    SELECT * FROM reports
    QUALIFY coalesce(month > max(month) OVER (
        PARTITION BY loan_sequence_number ORDER BY received_at, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT *, lag(delinquency_status) OVER (PARTITION BY loan_sequence_number ORDER BY month)
              AS previous_status
FROM accepted
QUALIFY delinquency_status >= 3 AND coalesce(previous_status, 0) < 3
