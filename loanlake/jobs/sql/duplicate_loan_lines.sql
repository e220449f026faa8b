-- duplicate_loan_lines: expected rows, stated in DuckDB SQL over the feed tables.
SELECT input_file, date, customerId, paymentPeriod, loanAmount, currencyType, evaluationChannel,
       interest_rate, count(*) AS copies
FROM loan_feed GROUP BY ALL HAVING count(*) > 1
