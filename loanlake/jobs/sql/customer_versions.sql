-- customer_versions: expected rows, stated in DuckDB SQL over the feed tables.
SELECT customerId, firstName, lastName, phone, email, gender, address, is_active, InputFile FROM (
  SELECT *, input_file AS InputFile, row_number() OVER (
    PARTITION BY customerId ORDER BY file_modified DESC, input_file DESC, firstName DESC NULLS LAST,
      lastName DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST,
      address DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
  FROM customer_feed ) WHERE rn = 1
