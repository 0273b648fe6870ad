-- uses: loan_months
SELECT m.loan_sequence_number, m.month, m.loan[-1] IN ('0', '1', '2') AS is_test,
       CASE WHEN bool_or(n.state IN ('late3', 'repossessed', 'defaulted')) THEN true
            WHEN bool_or(n.state IN ('prepaid', 'removed') OR n.month_no = m.month_no + 12)
                THEN false END AS label
FROM loan_months AS m
LEFT JOIN loan_months AS n
  ON n.loan = m.loan AND n.month_no BETWEEN m.month_no + 1 AND m.month_no + 12
WHERE m.state IN ('current', 'late1', 'late2')
GROUP BY ALL
