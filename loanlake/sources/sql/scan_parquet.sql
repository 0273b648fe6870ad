-- uses: curate_performance
SELECT * FROM curate_performance
WHERE monthly_reporting_period BETWEEN DATE '2007-07-01' AND DATE '2012-06-01'
