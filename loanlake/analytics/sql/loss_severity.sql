-- uses: first_defaults
WITH marked AS (
    SELECT *, net_sale_proceeds IS NULL AS is_unknown,
           actual_loss_calculation IS NOT NULL AND zero_balance_removal_upb > 0 AS is_settled
    FROM first_defaults
), exact AS (
    SELECT reporting_year, zero_balance_code, is_unknown, is_settled,
           (coalesce(COLUMNS('removal_upb|proceeds|recoveries|^expenses|actual_loss'), 0)
            * coalesce(is_settled::INTEGER, 0))::VARCHAR::DECIMAL(20, 2)
    FROM marked
)
SELECT reporting_year, zero_balance_code, count(*) AS n_defaults,
       count(*) FILTER (is_unknown) AS n_unknown_proceeds, count(*) FILTER (is_settled) AS n_settled,
       sum(zero_balance_removal_upb)::DECIMAL(20, 2) AS exposure,
       sum(net_sale_proceeds)::DECIMAL(20, 2) AS proceeds,
       sum(mi_recoveries + non_mi_recoveries)::DECIMAL(20, 2) AS recoveries,
       sum(-expenses)::DECIMAL(20, 2) AS costs,
       sum(-actual_loss_calculation)::DECIMAL(20, 2) AS loss,
       loss::DOUBLE / nullif(exposure, 0)::DOUBLE AS severity
FROM exact
GROUP BY reporting_year, zero_balance_code
