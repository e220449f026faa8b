-- portfolio_repayment_forecast: expected rows, stated in DuckDB SQL over the feed tables.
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
), repayable AS (
  SELECT *, interest_rate / 1200 AS r FROM loans
  WHERE date IS NOT NULL AND payment_period BETWEEN 1 AND 600 AND loan_amount > 0 AND isfinite(loan_amount)
    AND interest_rate BETWEEN 0 AND 100
), due AS (
  SELECT date_trunc('month', date) + to_months(k::INTEGER) AS due_month, currency_type, loan_amount, r,
         CASE WHEN r = 0 THEN 1 - (k - 1) / payment_period
              ELSE (pow(1 + r, payment_period) - pow(1 + r, k - 1)) / (pow(1 + r, payment_period) - 1) END AS before,
         CASE WHEN r = 0 THEN 1 - k / payment_period
              ELSE (pow(1 + r, payment_period) - pow(1 + r, k)) / (pow(1 + r, payment_period) - 1) END AS after
  FROM (SELECT *, unnest(range(1, payment_period + 1)) AS k FROM repayable
        WHERE year(date) * 12 + month(date) + payment_period <= 9999 * 12 + 12)
)
SELECT CAST(due_month AS DATE) AS due_month, currency_type, count(*) AS instalments,
       sum(loan_amount * (before - after)) AS principal_due, sum(loan_amount * before * r) AS interest_due,
       sum(loan_amount * after) AS balance_left
FROM due GROUP BY ALL
