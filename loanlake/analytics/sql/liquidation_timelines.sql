-- uses: first_defaults
SELECT reporting_year, zero_balance_code, count(*) AS n_defaults, count(timeline) AS n_usable,
       count(defect_settlement_date) AS n_defects, avg(timeline) AS mean_months,
       quantile_disc(timeline, 0.5) AS median_months, quantile_disc(timeline, 0.9) AS p90_months
FROM (
    SELECT *, CASE WHEN ddlpi <= zero_balance_effective_date
                   THEN date_diff('month', ddlpi, zero_balance_effective_date)::INTEGER END AS timeline
    FROM first_defaults
)
GROUP BY ALL
