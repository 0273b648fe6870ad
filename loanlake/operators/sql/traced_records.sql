-- The curated records, each with its raw values as the struct sent.
WITH raw AS (SELECT *, loan_performance AS sent FROM loan_performance)
-- include: standard_rules
