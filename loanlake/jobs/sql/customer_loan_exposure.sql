-- customer_loan_exposure: expected rows, stated in DuckDB SQL over the feed tables.
WITH loans AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(substr(customerId, 4, 11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4, 11)) AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(paymentPeriod, '[+-]?[0-9]+') THEN TRY_CAST(paymentPeriod AS INTEGER) END AS payment_period,
         CASE WHEN regexp_full_match(loanAmount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(loanAmount AS DOUBLE) END AS loan_amount,
         currencyType AS currency_type,
         evaluationChannel AS evaluation_channel,
         CASE WHEN regexp_full_match(interest_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)') THEN TRY_CAST(interest_rate AS DOUBLE) END AS interest_rate,
         input_file AS InputFile,
         CAST(file_modified AS TIMESTAMP) AS file_modified
  FROM loan_feed
)
SELECT customer_id, currency_type, count(*) AS loans, sum(loan_amount) AS total_amount,
       max(loan_amount) AS max_amount, avg(interest_rate) AS avg_rate, min(date) AS first_date, max(date) AS last_date
FROM loans GROUP BY customer_id, currency_type
