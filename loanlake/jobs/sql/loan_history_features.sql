-- loan_history_features: expected rows, stated in DuckDB SQL over the feed tables.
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
SELECT date, customer_id, currency_type, loan_amount,
       CASE WHEN known THEN count(*) OVER earlier END AS prior_loans,
       CASE WHEN known THEN count(*) OVER (PARTITION BY known, customer_id ORDER BY date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS loans_90d,
       CASE WHEN known THEN count(*) OVER (PARTITION BY known, customer_id ORDER BY date RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS loans_365d,
       CASE WHEN known THEN sum(CASE WHEN isfinite(loan_amount) THEN loan_amount END) OVER (
         PARTITION BY known, customer_id, currency_type ORDER BY date
         RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) END AS amount_365d,
       CASE WHEN known THEN CAST(date - max(date) OVER earlier AS INTEGER) END AS days_since_last
FROM (SELECT *, date IS NOT NULL AND customer_id IS NOT NULL AS known FROM loans)
WINDOW earlier AS (PARTITION BY known, customer_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
