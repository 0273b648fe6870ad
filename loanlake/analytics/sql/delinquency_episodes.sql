-- uses: loan_months
WITH behind AS (
    SELECT * FROM loan_months WHERE state IN ('late1', 'late2', 'late3', 'repossessed')
), numbered AS (
    SELECT b.*, count(*) FILTER (a.loan IS NULL) OVER (PARTITION BY b.loan ORDER BY b.month) AS number
    FROM behind AS b LEFT JOIN behind AS a ON a.loan = b.loan AND a.month_no = b.month_no - 1
), episodes AS (
    SELECT loan_sequence_number, number::INTEGER AS episode_no, min(month) AS start_month,
           max(month) AS end_month, count(*)::INTEGER AS n_months,
           max(delinquency_status) AS worst_status
    FROM numbered
    GROUP BY ALL
)
SELECT e.*, coalesce(n.state, 'no_row') AS ended_by
FROM episodes AS e
LEFT JOIN loan_months AS n
  ON n.loan = e.loan_sequence_number AND n.month = e.end_month + INTERVAL 1 MONTH
