-- customer_quarantine: expected rows, stated in DuckDB SQL over the feed tables.
SELECT * FROM (
  SELECT input_file, customerId, email, is_active, list_filter([CASE WHEN NOT coalesce(regexp_full_match(trim(customerId), '[Cc][Uu][Ss][0-9]{11}'), false) THEN 'bad_id' END, CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]*\.[^@]*') THEN 'bad_email' END, CASE WHEN NOT coalesce(is_active IN ('True', 'False', 'true', 'false', '1', '0'), false) THEN 'bad_status' END], lambda x: x IS NOT NULL) AS reasons
  FROM customer_feed) WHERE len(reasons) > 0
