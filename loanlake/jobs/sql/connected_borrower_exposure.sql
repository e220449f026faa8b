-- connected_borrower_exposure: expected rows, stated in DuckDB SQL over the feed tables.
WITH RECURSIVE loans AS (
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
), contacts AS (
  SELECT 'email' AS kind, lower(trim(email)) AS contact, customer_id FROM customers
  UNION ALL SELECT 'address', lower(trim(customer_address)), customer_id FROM customers
  UNION ALL SELECT 'phone', replace(phone_number, ' ', ''), customer_id FROM customers
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (kind, contact)
  WHERE contact <> '' AND a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL
), reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), groups AS (
  SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY a
), sizes AS (
  SELECT group_id, count(*) AS customers FROM groups GROUP BY group_id
)
SELECT coalesce(g.group_id, l.customer_id) AS group_id, l.currency_type, coalesce(any_value(s.customers), 1) AS customers,
       count(DISTINCT l.customer_id) AS borrowers, count(*) AS loans, sum(l.loan_amount) AS total_amount
FROM loans l LEFT JOIN groups g USING (customer_id) LEFT JOIN sizes s USING (group_id)
WHERE l.customer_id IS NOT NULL GROUP BY 1, 2
