-- uses: loan_months
SELECT loan_sequence_number, (month + INTERVAL 1 MONTH)::DATE AS gap_start,
       (lead(month) OVER history - INTERVAL 1 MONTH)::DATE AS gap_end,
       lead(month_no) OVER history - month_no - 1 AS n_missing
FROM loan_months
WINDOW history AS (PARTITION BY loan ORDER BY month)
QUALIFY n_missing > 0
