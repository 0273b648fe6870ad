-- uses: loan_lifetime_summary, scan_csv_inferred
WITH terms AS (
    SELECT loan_sequence_number, servicer_name, (floor(credit_score / 50) * 50)::INTEGER AS score_band
    FROM scan_csv_inferred
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loan_sequence_number
        ORDER BY terms_file_id DESC, servicer_name DESC NULLS LAST, credit_score DESC NULLS LAST)
)
SELECT servicer_name, score_band, count(*) AS n_loans, count(first_serious_month) AS n_serious,
       count(*) FILTER (outcome = 'prepaid') AS n_prepaid,
       count(*) FILTER (outcome = 'defaulted') AS n_defaulted,
       n_defaulted / n_loans AS default_rate,
       sum(n_defaulted) OVER band / sum(n_loans) OVER band AS band_default_rate
FROM loan_lifetime_summary LEFT JOIN terms USING (loan_sequence_number)
GROUP BY servicer_name, score_band
WINDOW band AS (PARTITION BY score_band)
