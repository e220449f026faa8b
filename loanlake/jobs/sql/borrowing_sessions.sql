-- borrowing_sessions: expected rows, stated in DuckDB SQL over the feed tables.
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
), dated AS (
  SELECT *, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS since FROM loans
  WHERE date IS NOT NULL AND customer_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (since IS NULL OR since > 30) OVER (PARTITION BY customer_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS number FROM dated
), sessions AS (
  SELECT customer_id, number, min(date) AS first_date, max(date) AS last_date FROM numbered GROUP BY ALL
), paused AS (
  SELECT *, CAST(first_date - lag(last_date) OVER (PARTITION BY customer_id ORDER BY number) AS INTEGER) AS pause_days FROM sessions
)
SELECT customer_id, first_date, last_date, currency_type, count(*) AS loans,
       sum(CASE WHEN isfinite(loan_amount) THEN loan_amount END) AS total_amount, pause_days
FROM numbered JOIN paused USING (customer_id, number) GROUP BY ALL
