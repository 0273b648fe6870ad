-- uses: loan_months
WITH periods AS (
    SELECT loan, month, unnest(generate_series(month_no - 11, month_no)) AS month_no, since
    FROM (
        SELECT *, month_no - max(month_no) FILTER (is_delinquent)
                                 OVER (PARTITION BY loan ORDER BY month) AS since
        FROM loan_months
    )
)
SELECT loan AS loan_sequence_number, periods.month,
       string_agg(CASE WHEN record_id IS NULL THEN '-' WHEN delinquency_status IS NULL THEN 'X'
                       ELSE least(greatest(delinquency_status, 0), 9)::VARCHAR END,
                  '' ORDER BY month_no) AS pay_string,
       (count(*) FILTER (is_delinquent))::INTEGER AS n_delinquent,
       max(delinquency_status) AS worst_status, since AS months_since_delinquent
FROM periods LEFT JOIN loan_months USING (loan, month_no)
GROUP BY loan, periods.month, since
