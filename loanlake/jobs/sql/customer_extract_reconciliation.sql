-- customer_extract_reconciliation: expected rows, stated in DuckDB SQL over the feed tables.
WITH latest AS (
  SELECT input_file FROM customer_feed ORDER BY file_modified DESC, input_file DESC LIMIT 1),
e AS (SELECT * EXCLUDE (rn) FROM (SELECT customerId, firstName, lastName, phone, email, gender, address, is_active,
        row_number() OVER (PARTITION BY customerId ORDER BY firstName DESC NULLS LAST, lastName DESC NULLS LAST,
          phone DESC NULLS LAST, email DESC NULLS LAST, gender DESC NULLS LAST, address DESC NULLS LAST,
          is_active DESC NULLS LAST) AS rn
      FROM customer_feed WHERE input_file = (SELECT input_file FROM latest) AND customerId IS NOT NULL) WHERE rn = 1),
s AS (SELECT customerId, firstName, lastName, phone, email, gender, address,
             CASE WHEN is_active THEN 'True' WHEN NOT is_active THEN 'False' END AS is_active FROM customer_source),
j AS (SELECT coalesce(s.customerId, e.customerId) AS customerId, s.customerId IS NOT NULL AS in_s,
             e.customerId IS NOT NULL AS in_e,
             list_filter([CASE WHEN s.firstName IS DISTINCT FROM e.firstName THEN 'firstName' END, CASE WHEN s.lastName IS DISTINCT FROM e.lastName THEN 'lastName' END, CASE WHEN s.phone IS DISTINCT FROM e.phone THEN 'phone' END, CASE WHEN s.email IS DISTINCT FROM e.email THEN 'email' END, CASE WHEN s.gender IS DISTINCT FROM e.gender THEN 'gender' END, CASE WHEN s.address IS DISTINCT FROM e.address THEN 'address' END, CASE WHEN s.is_active IS DISTINCT FROM e.is_active THEN 'is_active' END],
                         lambda x: x IS NOT NULL) AS diff
      FROM s FULL OUTER JOIN e ON s.customerId = e.customerId)
SELECT customerId, CASE WHEN NOT in_e THEN 'only_source' WHEN NOT in_s THEN 'only_extract' ELSE 'changed' END AS status,
       CASE WHEN in_s AND in_e THEN diff ELSE []::VARCHAR[] END AS changed
FROM j WHERE NOT (in_s AND in_e) OR len(diff) > 0
