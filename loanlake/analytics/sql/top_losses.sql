-- uses: first_defaults
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY actual_loss_calculation, loan)::INTEGER
           AS loss_rank,
       loan_sequence_number, month, -actual_loss_calculation AS loss,
       loss / sum(loss) OVER (PARTITION BY file_name) AS share
FROM first_defaults
WHERE actual_loss_calculation < 0
QUALIFY loss_rank <= 10
