"""Portfolio, cohort, loss and projection reports over loan histories.

Parameters named ``months`` expect the output of ``operators.histories.loan_months``; those named
``loans`` expect the output of ``analytics.lifetimes.loan_lifetimes``. Windows not partitioned by
loan run on aggregates, whose size depends on the date range rather than the number of loans.
"""
