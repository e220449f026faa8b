-- time_to_next_loan: expected rows, stated in DuckDB SQL over the feed tables.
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
), days AS (
  SELECT DISTINCT customer_id, date FROM loans WHERE date IS NOT NULL AND customer_id IS NOT NULL
), waits AS (
  SELECT lead(date) OVER (PARTITION BY customer_id ORDER BY date) AS next, coalesce(next, max(date) OVER ()) - date AS days FROM days
), lengths AS (
  SELECT CAST(days AS INTEGER) AS days, CAST(sum(count(*)) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, count(next) AS ended FROM waits GROUP BY days
)
SELECT days, at_risk, ended, product(1 - ended / at_risk) OVER (ORDER BY days) AS still_waiting FROM lengths WHERE ended > 0
