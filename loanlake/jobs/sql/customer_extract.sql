-- customer_extract: expected rows, stated in DuckDB SQL over the feed tables.
SELECT customerId, firstName, lastName, phone, email, gender, address,
       CASE WHEN is_active THEN 'True' WHEN NOT is_active THEN 'False' END AS is_active FROM customer_source
