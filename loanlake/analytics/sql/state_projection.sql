-- uses: roll_rate_matrix, loan_lifetime_summary
WITH RECURSIVE pairs AS (
    SELECT from_state, unnest(states) AS to_state
    FROM (
        SELECT unnest(states) AS from_state, states
        FROM (SELECT ['current', 'late1', 'late2', 'late3', 'repossessed', 'unknown', 'prepaid',
                      'defaulted', 'removed'] AS states)
    )
), chances AS (
    SELECT from_state, to_state,
           coalesce(coalesce(sum(n_moves), 0) / sum(sum(n_moves)) OVER (PARTITION BY from_state),
                    (from_state = to_state)::INTEGER) AS chance
    FROM pairs LEFT JOIN roll_rate_matrix USING (from_state, to_state)
    GROUP BY from_state, to_state
), projected AS (
    SELECT l.file_name, 0 AS step, state, count(*)::DOUBLE AS expected_loans
    FROM loan_lifetime_summary AS l
    JOIN loan_months AS m ON m.loan = l.loan_sequence_number AND m.month = l.last_month
    WHERE outcome = 'active'
    GROUP BY l.file_name, state
    UNION ALL
    SELECT file_name, step + 1, to_state, sum(expected_loans * chance)
    FROM projected JOIN chances ON from_state = state
    WHERE step < 36
    GROUP BY file_name, step, to_state
)
SELECT * FROM projected WHERE step > 0
