SELECT * FROM loan_performance
