-- uses: loan_lifetime_summary
WITH counts AS (
    SELECT year(first_month)::INTEGER AS start_year, duration,
           sum(count(*)) OVER (PARTITION BY start_year ORDER BY duration DESC)::BIGINT AS n_at_risk,
           count(*) FILTER (outcome = 'prepaid') AS n_prepaid,
           count(*) FILTER (outcome = 'defaulted') AS n_defaulted,
           count(*) FILTER (outcome IN ('active', 'removed')) AS n_censored
    FROM loan_lifetime_summary
    GROUP BY start_year, duration
), surviving AS (
    SELECT *, product(1 - (n_prepaid + n_defaulted) / n_at_risk) OVER cohort AS survival,
           coalesce(product(1 - (n_prepaid + n_defaulted) / n_at_risk)
                    OVER (cohort ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS entering
    FROM counts
    WINDOW cohort AS (PARTITION BY start_year ORDER BY duration)
)
SELECT * EXCLUDE (entering),
       sum(entering * n_prepaid / n_at_risk) OVER ages AS prepaid_incidence,
       sum(entering * n_defaulted / n_at_risk) OVER ages AS default_incidence
FROM surviving
WINDOW ages AS (PARTITION BY start_year ORDER BY duration)
