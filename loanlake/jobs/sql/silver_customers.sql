-- silver_customers: expected rows, stated in DuckDB SQL over the feed tables.
WITH cust_typed AS (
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
SELECT customer_id, first_name, last_name, phone_number, email, gender, customer_address, active_status, InputFile FROM customers
