-- uses: keyed_records
SELECT cutoff, loan_sequence_number, record_id, month, current_actual_upb, delinquency_status,
       zero_balance_code, date_diff('month', month, cutoff)::INTEGER AS months_stale
FROM keyed_records
JOIN (SELECT make_date(y, 1, 1) AS cutoff FROM range(2005, 2026, 5) AS years(y))
  ON received_at < cutoff
QUALIFY 1 = row_number()
    OVER (PARTITION BY cutoff, loan ORDER BY month DESC, received_at DESC, record_id DESC)
