-- uses: loan_months
SELECT grouping(file_name, reporting_year, ltv_band)::INTEGER AS level, file_name, reporting_year,
       ltv_band, count(*) AS n_months, count(DISTINCT loan) AS n_loans,
       count(*) FILTER (is_delinquent) AS n_delinquent, count(*) FILTER (is_prepaid) AS n_prepaid,
       count(*) FILTER (is_defaulted) AS n_defaulted
FROM (
    SELECT *, CASE WHEN coalesce(estimated_ltv, 999) = 999 THEN 'unknown'
                   WHEN estimated_ltv > 100 THEN 'underwater' WHEN estimated_ltv > 80 THEN 'high'
                   WHEN estimated_ltv > 60 THEN 'medium' ELSE 'low' END AS ltv_band
    FROM loan_months
)
GROUP BY CUBE (file_name, reporting_year, ltv_band)
