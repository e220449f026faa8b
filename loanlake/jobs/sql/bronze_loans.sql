-- bronze_loans: expected rows, stated in DuckDB SQL over the feed tables.
SELECT date, customerId, CASE WHEN regexp_full_match(paymentPeriod, '[+-]?[0-9]+') THEN TRY_CAST(paymentPeriod AS INTEGER) END AS paymentPeriod, CASE WHEN regexp_full_match(loanAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(loanAmount AS DOUBLE) END AS loanAmount,
       currencyType, evaluationChannel, CASE WHEN regexp_full_match(interest_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(interest_rate AS DOUBLE) END AS interest_rate, input_file AS InputFile
FROM loan_feed
