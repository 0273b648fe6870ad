-- uses: curated_feed_rows, ordered_deliveries, curated_pool_rows, curate_performance
SELECT * FROM (
    SELECT 'alder' AS source_name, loan_sequence_number AS loan_number,
           monthly_reporting_period AS month, current_actual_upb AS balance,
           current_interest_rate AS rate, delinquency_status AS months_late,
           is_delinquent, is_prepaid, is_defaulted
    FROM curated_feed_rows JOIN ordered_deliveries USING (file_id)
    WHERE is_last
    QUALIFY row_number() OVER (
        PARTITION BY loan_sequence_number, monthly_reporting_period
        ORDER BY delivered_at DESC, file_id DESC, line_id DESC
    ) = 1
    UNION ALL
    SELECT 'birch', loan_ref, as_of, balance, rate_bp / 100, months_late,
           is_delinquent, is_prepaid, is_defaulted
    FROM curated_pool_rows
    QUALIFY row_number() OVER (
        PARTITION BY loan_ref, as_of ORDER BY file_path DESC, line_id DESC
    ) = 1
    UNION ALL
    SELECT 'cedar', loan_sequence_number, monthly_reporting_period, current_actual_upb,
           current_interest_rate, delinquency_status, is_delinquent, is_prepaid, is_defaulted
    FROM curate_performance
    QUALIFY row_number() OVER (
        PARTITION BY loan_sequence_number, monthly_reporting_period
        ORDER BY received_at DESC, record_id DESC
    ) = 1
)
WHERE loan_number IS NOT NULL AND month IS NOT NULL
