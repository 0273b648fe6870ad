-- uses: loan_months
WITH present AS (
    SELECT loan, month, state,
           if(zero_balance_code IS NULL, current_actual_upb::VARCHAR::DECIMAL(20, 2), NULL) AS held
    FROM loan_months
), previous AS (
    SELECT loan, (month + INTERVAL 1 MONTH)::DATE AS month, held AS was FROM present
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM loan_months
), flows AS (
    SELECT month, sum(was) AS opening, sum(held) FILTER (was IS NULL) AS added,
           sum(was - held) AS paid_down, sum(was) FILTER (state = 'prepaid') AS prepaid,
           sum(was) FILTER (state = 'defaulted') AS defaulted,
           sum(was) FILTER (held IS NULL AND coalesce(state, '') NOT IN ('prepaid', 'defaulted'))
               AS other_out,
           sum(held) AS closing
    FROM present FULL JOIN previous USING (loan, month)
    GROUP BY month
)
SELECT month, coalesce(COLUMNS(flows.* EXCLUDE (month)), 0)::DECIMAL(20, 2)
FROM calendar LEFT JOIN flows USING (month)
