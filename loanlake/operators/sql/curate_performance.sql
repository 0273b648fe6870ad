WITH raw AS (SELECT * FROM loan_performance)
-- include: standard_rules
