-- loans_to_inactive_customers: expected rows, stated in DuckDB SQL over the feed tables.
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
), cust_typed AS (
  SELECT CASE WHEN regexp_full_match(trim(substr(customerId, 4)), '[+-]?[0-9]+') THEN TRY_CAST(trim(substr(customerId, 4)) AS BIGINT) END AS customer_id, customerId,
         firstName AS first_name, lastName AS last_name, phone AS phone_number, email, gender,
         address AS customer_address, is_active AS active_status, input_file AS InputFile,
         CAST(file_modified AS TIMESTAMP) AS file_modified
  FROM customer_feed
), customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY file_modified DESC, InputFile DESC, customerId DESC NULLS LAST, first_name DESC NULLS LAST,
               last_name DESC NULLS LAST, phone_number DESC NULLS LAST, email DESC NULLS LAST,
               gender DESC NULLS LAST, customer_address DESC NULLS LAST, active_status DESC NULLS LAST) AS rn
    FROM cust_typed) WHERE rn = 1
)
SELECT l.customer_id, l.date AS loan_date, l.loan_amount, l.InputFile AS input_file, c.file_modified AS inactive_since
FROM loans l JOIN customers c ON c.customer_id = l.customer_id
WHERE lower(trim(c.active_status)) IN ('false', '0') AND l.date > CAST(c.file_modified AS DATE)
