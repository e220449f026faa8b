-- landed_loan_lines: expected rows, stated in DuckDB SQL over the feed tables.
SELECT date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel, interest_rate,
       input_file AS source_file FROM loan_feed WHERE input_file LIKE '%csv'
