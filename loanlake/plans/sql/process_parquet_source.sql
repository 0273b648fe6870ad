-- uses: curate_performance
SELECT unnest(['dataset', 'table']) AS sink, *
FROM (
    SELECT file_name, reporting_year, reporting_month, count(*) AS n_rows,
           count(*) FILTER (is_delinquent) AS n_delinquent,
           count(*) FILTER (is_prepaid) AS n_prepaid, count(*) FILTER (is_defaulted) AS n_defaulted,
           sum(current_actual_upb) AS upb, sum(net_sale_proceeds) AS proceeds
    FROM curate_performance
    GROUP BY ALL
)
